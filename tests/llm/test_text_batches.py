import time

import pyarrow as pa

from wikiflow.llm import text_batches
from wikiflow.llm.text_batches import kept, text_slices


def test_values_are_kept_between_tasks_and_given_back_when_idle(monkeypatch):
    monkeypatch.setattr(text_batches, "IDLE_SECONDS", 0.2)
    made = []
    make = lambda key: made.append(key) or {"key": key}
    for _ in range(3):
        with kept(make, "a") as value:
            assert value == {"key": "a"}
            time.sleep(0.3)  # a long task does not lose it
    assert made == ["a"]
    with kept(make, "b"):
        pass
    assert made == ["a", "b"] and len(text_batches._kept) == 1
    time.sleep(0.6)
    assert not text_batches._kept
    with kept(make, "b"):
        pass
    assert made == ["a", "b", "b"]


def test_slices_are_bounded_by_bytes_and_let_go_of_read_batches():
    held, sizes = [], []

    def read():
        for _ in range(3):
            held.append(pa.total_allocated_bytes())
            yield pa.RecordBatch.from_pydict({"text": ["x" * text_batches.CHUNK_BYTES] * 4 + ["", None]})

    for rows in text_slices(read(), "text"):
        sizes.append(rows.num_rows)
        del rows
    assert sizes == [1, 1, 1, 3] * 3
    assert max(held) - held[0] < text_batches.CHUNK_BYTES
