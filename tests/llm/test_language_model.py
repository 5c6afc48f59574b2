"""The n-gram model against the same formulas over plain dictionaries."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from wikiflow.llm.language_model import Discounts, score_documents, train


@pytest.mark.parametrize("order", [2, 3, 4])
def test_matches_plain_counts(spark, tmp_path, order):
    # made up for the test: Markov text over few words, odd rows
    rng = random.Random(3)
    vocabulary = ["The", "cat", "é", "sat,", "on", "mats", "x1", "and", "dog", "ran"]
    rows = []
    for i in range(120):
        at, out = rng.randrange(10), []
        for _ in range(rng.randint(0, 60)):
            at = (at * 3 + rng.choice([0, 0, 1, 5])) % 10
            out.append(vocabulary[at] if rng.random() < 0.97 else f"rare{rng.randrange(60)}")
        rows.append((i, " ".join(out), "x"))
    rows += [(500, None, "x"), (501, "", "x"), (502, " \n", "x"), (503, "the cat " * 40_000, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")

    tokens = {i: [*((t or "").encode().lower().split()), "end"] for i, t, _ in rows}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    words, longest = Counter(), Counter()
    framed = lambda own: list(zip(*(["start"] * k + own for k in range(order - 1, -1, -1))))
    for i, own in tokens.items():
        if not held[i]:
            words.update(own)
            longest.update(framed(own))
    counts = {order: longest}
    for size in range(order - 1, 0, -1):  # shorter ones count the different words before them
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])
    after = defaultdict(list)
    for size in range(2, order + 1):
        for gram, n in counts[size].items():
            after[gram[:-1]].append(n)
    discounts = {size: Discounts.of(*(sum(n == k for n in found.values()) for k in (1, 2, 3, 4))) for size, found in counts.items()}
    taken = lambda size, n: discounts[size][min(n, 3) - 1] if n else 0
    unseen = sum(taken(1, n) for n in counts[1].values()) / len(counts[2]) / (len(words) + 1)

    def chance(*gram):
        size, n = len(gram), counts[len(gram)][gram]
        if size == 1:
            return (n - taken(1, n)) / len(counts[2]) + unseen
        own, context = chance(*gram[1:]), after.get(gram[:-1])
        return (n - taken(size, n) + sum(taken(size, m) for m in context) * own) / sum(context) if context else own

    for a in ("start", b"cat", b"never"):
        context = ["start"] * (order - 2) + [a]
        assert math.isclose(sum(chance(*context, b) for b in words) + chance(*context, "unknown"), 1)
    total = sum(words.values())
    got = {r.doc_id: r for r in score_documents(spark, str(tmp_path), order).collect()}
    assert len(got) == len(rows)
    for i, own in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own), sum(words[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, sum(math.log10((words[t] + 0.5) / (total + 0.5 * (len(words) + 1))) for t in own), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(chance(*gram)) for gram in framed(own)), rel_tol=1e-9)


def test_second_word_back_counts(spark, tmp_path):
    # made up for the test: what follows "b" depends on the word before it
    rows = [(i, "a b c" if i % 2 else "x b y") for i in range(200)] + [(1000, "a b c"), (1001, "a b y")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.score for r in score_documents(spark, str(tmp_path)).collect()}
    assert got[1000] > got[1001] + 1


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert score_documents(spark, str(tmp_path)).count() == 0


def test_model_and_working_files_stay_small(spark, tmp_path):
    # made up for the test: random words, so that nearly every n-gram occurs once
    rng = random.Random(5)
    texts = spark.createDataFrame([(" ".join(f"w{rng.randrange(20_000)}" for _ in range(1000)),) for _ in range(200)], "text string")
    model = train(texts, f"file://{tmp_path}/model")
    assert model.tokens == 200 * 1001
    size = sum(f.stat().st_size for f in (tmp_path / "model").rglob("*") if f.is_file())
    assert size < 40 * model.tokens
