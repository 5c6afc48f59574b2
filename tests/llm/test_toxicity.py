"""Toxicity: the automaton against plain edit distance, and accuracy on held-out rows."""

import random

from pyspark.sql import functions as F

from wikiflow.llm.toxicity import END, FuzzyLexicon, document_toxicity, learn_terms, training_documents


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_matches_edit_distance():
    rng = random.Random(4)
    whole, begins = ["abcab", "bbaca", "cacbab", "cab"], ["accb"]
    lexicon = FuzzyLexicon([w + END for w in whole] + begins)
    for _ in range(4000):
        word = "".join(rng.choices("abcé", k=rng.randint(1, 8)))
        near = [edits(word, w) for w in whole if len(w) >= 5 or word == w]
        want = 0 if any(word.startswith(b) for b in begins) else min((n for n in near if n < 2), default=None)
        assert lexicon.distance(word) == want, word


def test_misspelled_term_with_a_plural(spark):
    # made up for the test: an invented insult in two forms, and other words
    rows = [(f"you {'zorkwit' if i % 5 < 3 else 'zorkwits'} there", 1) for i in range(100)]
    rows += [(f"you and w{i} there", 0) for i in range(300)]
    terms = learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    lexicon = FuzzyLexicon(terms)
    assert [lexicon.distance(w) for w in ("zorkwit", "zorkwits", "zorkwitted", "zorkwet", "zzorkwits", "orkwit", "zarkwet", "there")] == [0, 0, 0, 1, 1, 1, None, None]


def test_misspelled_beginning_does_not_count():
    lexicon = FuzzyLexicon(["abcd", "abcdef" + END])
    assert [lexicon.distance(w) for w in ("abcdxyz", "abxdxyz", "abxdef", "abxd")] == [0, None, 1, None]


def test_held_out_accuracy(spark, tmp_path):
    # made up for the test: documents with invented insults, misspelled and quoted ones, odd rows
    rng = random.Random(6)
    filler = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    rows, labels = [], []
    for i in range(900):
        words, toxic = rng.choices(filler, k=60), int(i % 4 == 0)
        if toxic:
            words[rng.randrange(60)] = rng.choice(["Zorkwit!", "glumpo", "vraxi" + rng.choice("abcdefgh") * 2])
        rows.append((i, " ".join(words), "en"))
        labels.append((i, 1, toxic if i % 7 else None))
    rows += [(2000, "you zorkwet " + " ".join(filler[:20]), "en"), (2001, f'he wrote "what a zorkwit" and {filler[3]}', "en"),
             (2002, None, "en"), (2003, "", None), (2003, "", None), (2004, "a b " * 20_000 + "glumpo", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, level string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = document_toxicity(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    wrong = [i for i in range(900) if by_id[i].held_out and by_id[i].predicted != int(i % 4 == 0)]
    assert sum(by_id[i].held_out for i in range(900)) > 100 and not wrong
    assert [by_id[i].predicted for i in range(2000, 2005)] == [1, 0, 0, 0, 1]


def test_without_labels(spark, tmp_path):
    spark.createDataFrame([(1, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [r.predicted for r in document_toxicity(spark, str(tmp_path)).collect()] == [0]


def test_equal_texts_with_different_labels_count_as_toxic(spark):
    docs = spark.createDataFrame([(k, "same" if k < 40 else f"text {k}") for k in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 7 == 0) for k in range(50)], "doc_id long, toxic boolean").withColumn("toxic", F.col("toxic").cast("int"))
    for parts in (1, 7):
        rows = training_documents(docs.repartition(parts), labels).collect()
        assert {r.text: r.toxic for r in rows}["same"] == 1 and len({r.text for r in rows}) == len(rows)
