"""The stored page table: later exports, repeated and late deliveries, and a stop in the middle."""

import pytest

from tests import brute
from wikiflow.jobs import current

# Export files made up for the test.
FILES = {
    "a/2/pages.xml": "<page><title>Oak</title><revision><timestamp>4</timestamp></revision></page>",
    "b c/1/pages.xml": "<mediawiki>\r\n<page><title>Elm</title><revision><category>x</category></revision></page><page><title>Oak</title></page>",
    "a/1/pages.xml": "<page><title>Oak</title><revision><timestamp>3</timestamp><category>late</category></revision></page>",
    "a/1/empty.xml": "",
}


def expected(chunk_rows, files):
    """Each title's last usable record, in the order of export."""
    records = [(0, p["dump"], p["start"], p) for p in brute.pages_from_chunks(chunk_rows)]
    records += [(1, path, start, brute.parse_page(xml)) for path, text in files.items() for start, xml in brute.frame(text)]
    last = {}
    for _, source, start, p in sorted(records, key=lambda r: (r[0], r[1].encode(), r[2])):
        if not p["malformed"] and p["title"] is not None and p["has_revision"]:
            last[p["title"]] = (source, start, p["revision_ts"], p["categories"], p["crosslanguages"])
    return last


def rows(spark, store):
    found = current.current_pages(spark, store).collect()
    assert len({r.title for r in found}) == len(found)
    return {r.title: tuple(r)[1:] for r in found}


def deliver(folder, names):
    for name in names:
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(FILES[name].encode())


def test_exports_in_any_order_and_twice(spark, small_dir, tmp_path):
    store, folder = str(tmp_path / "store"), tmp_path / "exports"
    chunks = [tuple(r) for r in spark.read.parquet(f"{small_dir}/dump_chunks.parquet").select("dump", "chunk_no", "text").collect()]
    current.load_dumps(spark, small_dir, store, parts=8)
    assert rows(spark, store) == expected(chunks, {})
    current.load_dumps(spark, small_dir, store)
    names = list(FILES)
    deliver(folder, names[:2])
    assert current.apply_exports(spark, store, str(folder)) == 2
    deliver(folder, names[2:])  # a late file does not undo what came after it
    assert current.apply_exports(spark, store, str(folder)) == 1  # the empty file does not count
    assert rows(spark, store) == expected(chunks, FILES)
    updates = current._updates(spark, store)
    assert current.apply_exports(spark, store, str(folder)) == 0
    assert current._updates(spark, store) == updates and len(updates) == 3
    assert len(current._folders(spark, f"{updates[1]}/pages")) <= 3  # only the parts of two pages


def test_a_stopped_update_is_applied_again(spark, tmp_path, monkeypatch):
    store, folder = str(tmp_path / "store"), tmp_path / "exports"
    deliver(folder, list(FILES)[:1])
    current.apply_exports(spark, store, str(folder))
    before = rows(spark, store)
    deliver(folder, FILES)

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched:
        # pages are written, the list of files is not
        patched.setattr(spark.__class__, "createDataFrame", lambda self, *a, **k: type("Sources", (), {"select": stop})())
        with pytest.raises(Stopped):
            current.apply_exports(spark, store, str(folder))
    assert rows(spark, store) == before
    assert current.apply_exports(spark, store, str(folder)) == 2
    assert rows(spark, store) == expected([], FILES)
