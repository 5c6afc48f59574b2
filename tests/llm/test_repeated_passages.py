"""Repeated passages: planted ones are found and cut, all other text stays."""

import random

import numpy as np
import pyarrow as pa

from wikiflow.llm.repeated_passages import gear_hashes, repeated_passages, without_repeats
from wikiflow.llm.text_batches import words


def test_planted_passages(spark):
    # made up for the test: random words, passages shared by many documents, odd rows
    rng = random.Random(2)
    draw = lambda n: " ".join("".join(rng.choices("abcdefghié", k=rng.randint(2, 9))) for _ in range(n))
    passages = [draw(n) for n in (52, 52, 60, 90, 400)]
    line = draw(12)
    rows, planted = [], {}
    for i in range(200):
        k = i % 10
        text = f"{draw(rng.randint(0, 80))}\n{line}\n{draw(30)}"
        if k < len(passages):
            text += f" {passages[k]} {draw(rng.randint(0, 40))}"
            planted.setdefault(k, []).append(i)
        rows.append((i, text, "x", len(text)))
    rows += [(500, None, "x", 0), (501, "", "x", 0), (502, "word " * 5000, "x", 25000), (None, rows[0][1], "x", 3), (503, rows[9][1].upper().lower(), "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, n_chars long").repartition(4)
    found = repeated_passages(docs)
    spans = found.collect()
    late = {i for ids in planted.values() for i in ids[1:]}
    assert {s.doc_id for s in spans} == late | {503}
    texts = {r[0]: r[1] for r in rows}
    for s in spans:
        assert texts[s.doc_id].encode()[s.begin:s.end].decode().lower() in texts[s.kept_in].lower()
    left = {r.doc_id: r for r in without_repeats(docs, found).collect()}
    assert len(left) == len(rows)
    for i in range(200):
        if i in late:
            assert passages[i % 10] not in left[i].text and left[i].n_chars == len(left[i].text) < len(texts[i])
        else:
            assert left[i].text == texts[i]
    assert left[500].text is None and left[502].text == texts[502]


def test_short_lines_of_different_documents(spark):
    # made up for the test: lines of seven random words, each ending in a word after which a chunk ends
    rng = random.Random(5)
    draw = lambda k: "".join(rng.choices("abcdefghi", k=k))
    long_words = [draw(17) for _ in range(20_000)]
    (_, _, w), = words(pa.array([" ".join(long_words)]))
    closing = [long_words[k] for k in np.argsort(gear_hashes(w))[:200]]
    lines = iter([" ".join([*(draw(5) for _ in range(6)), last]) for last in closing])
    texts = {i: [next(lines) for _ in range(6)] for i in range(10)}
    texts[20] = [next(lines), *(texts[i][2] for i in range(5)), next(lines)]  # no two lines from one document
    texts[21] = [next(lines), *texts[6][2:4], next(lines)]
    texts[22] = [next(lines), texts[6][3], texts[7][2], next(lines)]
    texts[23] = [next(lines), texts[6][2], texts[6][3], texts[7][2], next(lines)]  # each two side by side before, not all three
    texts[24] = [next(lines), *texts[8][1:5], *texts[9][2:5], next(lines)]
    texts[25] = [next(lines), *texts[24][3:7], next(lines)]  # across the border of two passages
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = repeated_passages(docs)
    got = sorted((r.doc_id, r.kept_in, "\n".join(texts[r.doc_id]).encode()[r.begin:r.end].decode(), r.n_words) for r in found.collect())
    assert got == [(24, 8, "\n".join(texts[8][1:5]), 28), (24, 9, "\n".join(texts[9][2:5]), 21), (25, 24, "\n".join(texts[24][3:7]), 28)]
    left = {r.doc_id: r.text.split() for r in without_repeats(docs, found).collect()}
    assert all(left[i] == " ".join([t[0], t[-1]] if i in (24, 25) else t).split() for i, t in texts.items())


def test_overlapping_passages_are_cut_once(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    spans = spark.createDataFrame([(1, 2, 7), (1, 4, 5), (1, 6, 9)], "doc_id long, begin long, end long")
    assert [r.text for r in without_repeats(docs, spans).collect()] == ["a  f"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(docs, repeated_passages(docs)).count() == 0
