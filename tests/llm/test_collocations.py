import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wikiflow.llm.collocations import chunk_dictionary, document_collocations, find_collocations


def phrases(rows, longest=5):
    """Occurrences of all phrases by language, and the number of words."""
    found, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            own = re.findall("[^ \t]+", piece)
            totals[lang] += len(own)
            for size in range(1, longest + 1):
                found[lang].update(tuple(own[k:k + size]) for k in range(len(own) - size + 1))
    return found, totals


def collocations(rows, least, top=2000):
    found, totals = phrases(rows)
    result = []
    for lang, counts in found.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in candidates.items():
            if any(len(o) > len(phrase) and 100 * b >= 100 * a and any(o[k:k + len(phrase)] == phrase for k in range(len(o)))
                   for o, b in candidates.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


ODD = [("en", "To be, or not to be: that is the question.\nTo be\tor  NOT to be"), ("en", "a a a a a a a"), (None, None), (None, ""), ("de", None),
       (None, "x y z x y z"), ("und", "x y z,x y z"), ("fr", "  ... "), ("fr", "é É à. É é à"), ("en", "cafe au lait cafe au lait"), ("en", "ab")]


@pytest.mark.parametrize("least", [1, 2, 5])
def test_odd_texts_equal_plain_python(spark, least):
    rows = ODD * 3 + [("en", "one two three four five six seven " * 9)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    assert sorted(map(tuple, find_collocations(docs, least).collect())) == collocations(rows, least)


def test_only_the_best_phrases_of_a_language_are_reported(spark):
    docs = spark.createDataFrame(ODD * 2, "lang string, text string")
    assert sorted(map(tuple, find_collocations(docs, 2, top=3).collect())) == collocations(ODD * 2, 2, top=3)


def test_stored_documents_equal_plain_python(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("lang", "text").collect()]
    found = document_collocations(spark, f"{data_root}/sf0.01").collect()
    assert found and sorted(map(tuple, found)) == collocations(rows, 100)


def test_copies_share_their_chunks_and_every_word_is_owned_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    once = chunk_dictionary(docs)
    moved = docs.withColumn("text", F.concat(F.lit("another beginning "), "text"))
    more = chunk_dictionary(docs.unionByName(docs).unionByName(moved))
    totals = phrases([(r.lang, r.text) for r in docs.collect()], 1)[1]
    assert {r.lang: r.n for r in once.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n")).collect()} == dict(totals)
    assert more.count() < 1.3 * once.count()


def test_an_empty_table_has_no_collocations(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
