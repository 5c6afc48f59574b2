"""Facts read out of article text, infobox relations and missing translations, against plain Python."""

import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

from tests import brute
from wikiflow.jobs import current, graph, infobox, pages
from wikiflow.operators.pages import category_counts
from wikiflow.operators.translations import missing_translations
from wikiflow.operators.wikitext import parse_wikitext, text_edges


def between(text, opening, closing):
    """What stands directly after ``opening``, free of single brackets and bars, up to ``closing`` or a bar."""
    found = []
    for at in range(len(text)):
        if text.startswith(opening, at):
            end = at + 2
            while end < len(text) and text[end] not in opening + closing + "|":
                end += 1
            if end > at + 2 and (text.startswith(closing, end) or text[end:end + 1] == "|"):
                found.append(text[at + 2:end].strip(brute.CONTROL))
    return found


def expected_facts(text):
    while (at := text.find("<!--")) >= 0 and (end := text.find("-->", at + 4)) >= 0:
        text = text[:at] + "\0" + text[end + 3:]
    text = text.replace("\0", "")
    targets = between(text, "[[", "]]")
    links = [t.split("#")[0].strip(brute.CONTROL) for t in targets if not t.startswith("Category:")]
    categories = [t[9:].strip(brute.CONTROL) for t in targets if t.startswith("Category:")]
    return [list(filter(None, found)) for found in (links, categories, between(text, "{{", "}}"))]


def chunk_pages(spark, tables_dir):
    return brute.pages_from_chunks(map(tuple, spark.read.parquet(f"{tables_dir}/dump_chunks.parquet").select("dump", "chunk_no", "text").collect()))


def test_odd_markup(spark):
    # made up for the test
    texts = ["", "[[a]]", "[[[a]]", "[[a|b]] [[a#b]] [[#b]] [[ ]] [[]]", "[[a]b]] [[a[[b]]", "[[Category: x |y]] [[ Category:]] [[category:z]]",
             "{{t}} {{{t}}} {{a|{{b}}}} {{ c\n|x}} {{d", "<!-- [[x]] -->[[y<!-- - -->z]]<!-->[[u]]-->[[v]]<!-- [[w]]", "[[é\n]]\t[[漢字|x", "[[a" * 20_000 + "]]"]
    found = parse_wikitext(spark.createDataFrame(list(enumerate(texts)), "n int, wikitext string")).collect()
    assert {r.n: list(r)[1:] for r in found} == {n: expected_facts(t) for n, t in enumerate(texts)}


def test_text_of_dumps(spark, tables_dir):
    expected = {}
    for p in chunk_pages(spark, tables_dir):
        if p["has_revision"] and p["title"] is not None:
            text = ET.fromstring(p["xml"]).find("revision").find("text")
            expected[p["dump"], p["start"]] = [p["title"], *expected_facts("" if text is None else brute._own_text(text))]
    parsed = pages.parse_wikitext(spark, tables_dir)
    assert {(r.dump, r.start): list(r)[2:] for r in parsed.collect()} == expected
    assert {r.category: r.n for r in category_counts(parsed).collect()} == Counter(c for row in expected.values() for c in row[2])
    assert Counter(map(tuple, text_edges(parsed).collect())) == Counter((row[0], link) for row in expected.values() for link in row[1])


def test_relations_of_infoboxes(spark, tables_dir):
    titles = {p["title"] for p in chunk_pages(spark, tables_dir)} - {None}
    links = set(map(tuple, graph.edges(spark, tables_dir).collect()))
    expected = set()
    for r in infobox.infobox_attributes(spark, tables_dir).where("name IS NOT NULL").collect():
        for target in {r.value.strip(brute.CONTROL), *between(r.value, "[[", "]]")} & titles - {""}:
            expected.add((r.title, r.name, target, (r.title, target) in links))
    found = list(map(tuple, graph.infobox_relations(spark, tables_dir).collect()))
    assert len(found) == len(set(found)) and set(found) == expected


def gaps(page_rows, ranks, k):
    has = defaultdict(set)
    for title, values in page_rows:
        for value in values:
            has[re.split(":", value)[0].replace("İ", "i").lower()].add(title)
    order = sorted({t for t, _ in page_rows} & ranks.keys(), key=lambda t: (-round(ranks[t], 6), t.encode()))
    return {(language, n, t) for language, own in has.items() for n, t in enumerate([t for t in order if t not in own][:k], 1)}


def test_missing_translations(spark, tables_dir):
    rows = [(p["title"], p["crosslanguages"]) for p in chunk_pages(spark, tables_dir) if p["has_revision"] and p["title"] is not None]
    ranks = {r.title: r["rank"] for r in graph.pagerank_ranks(spark, tables_dir).collect()}
    found = graph.translation_gaps(spark, tables_dir, 7).collect()
    assert {(r.language, r.position, r.title) for r in found} == gaps(rows, ranks, 7) and found
    assert all(r["rank"] == ranks[r.title] for r in found)


def test_missing_translations_across_blocks(spark):
    # made up for the test: "all" is everywhere, "most" nearly, "none" only on a page without a rank
    rows = [(f"p{i:02}", ["All:x", "all"] + ["most"] * (i % 9 > 0) + ["few"] * (i in (0, 1, 30))) for i in range(40)] + [("off", ["none", ""])]
    ranks = {f"p{i:02}": float(100 - i // 3) for i in range(40)}
    table, ranked = spark.createDataFrame(rows, "title string, crosslanguages array<string>"), spark.createDataFrame(list(ranks.items()), "title string, rank double")
    for block in (1, 4, 1000):
        for k in (1, 3, 100):
            found = [(r.language, r.position, r.title) for r in missing_translations(table, ranked, k, block).collect()]
            assert len(found) == len(set(found)) and set(found) == gaps(rows, ranks, k)


def test_category_changes(spark):
    # made up for the test
    rows = [("Oak", True, "a", 5, "3", ["x", "é"]), ("Oak", False, "z", 9, "1", ["b", "a", "b"]), ("Oak", True, "a", 40, None, ["é", "x", "x"]),
            ("Oak", True, "b", 0, "2", []), ("Elm", True, "b", 1, "2", [""])]
    records = spark.createDataFrame(rows, "title string, exported boolean, source string, start long, revision_ts string, categories array<string>")
    assert sorted(map(tuple, current.category_changes(records).collect())) == [
        ("Elm", 1, "b", 1, "2", [""], []),
        ("Oak", 1, "z", 9, "1", ["a", "b"], []), ("Oak", 2, "a", 5, "3", ["x", "é"], ["a", "b"]),
        ("Oak", 3, "a", 40, None, [], []), ("Oak", 4, "b", 0, "2", [], ["x", "é"])]
