import random
import re

import pytest
from pyspark.sql import functions as F

from wikiflow.llm.license_scan import MARKERS, _outermost, document_licenses, find_licenses, signatures


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def places(text):
    own = words(text)
    return sorted((k, k + len(p.split()) - 1, label) for p, label in MARKERS.items()
                  for k in range(len(own)) if own[k:k + len(p.split())] == p.split())


TEXTS = {
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Apache Licence": "apache",
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1-or-later",
    "GNU Lesser General Public License v2.1 or MIT license": "lgpl-2.1,mit",
    "All rights reserved. All rights reserved.": "reserved",
    "Alle Rechte vorbehalten": "reserved",
    "Er kommt mit Apache und Lizenz": "",  # keywords alone
    "general public, license": "gpl",
    "rights all reserved ccé by": "",
    "cc by cc by": "cc-by",
    "GPLv2": "gpl-2.0",
    "": "", "  ...\x02\x03 ": "",
}


def test_known_texts(spark):
    rows = [(k, text, 7) for k, text in enumerate([*TEXTS, None, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, marked int")
    found = find_licenses(docs)
    assert found.columns == ["doc_id", "n_words", "licenses", "marked"]
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows)
    for k, text, _ in rows:
        assert got[k].n_words == len(words(text))
        assert ",".join(sorted({s.label for s in got[k].licenses})) == TEXTS.get(text, ""), text
        assert sorted((s.first, s.last, s.label) for s in got[k].marked) == places(text)


def test_spans_inside_others_are_dropped_unless_they_matter_more(spark):
    random.seed(2)
    cases = []
    for _ in range(60):
        spans = {(a, a + random.randrange(4), random.randrange(4)) for a in random.choices(range(9), k=random.randrange(1, 9))}
        cases.append([(a, b, p, f"{a}-{b}-{p}", False) for a, b, p in spans])
    spans = "array<struct<first: int, last: int, priority: int, label: string, marker: boolean>>"
    df = spark.createDataFrame(list(enumerate(cases)), f"k int, spans {spans}")
    for r in df.select("k", _outermost(F.col("spans")).alias("kept")).collect():
        own = [s[:3] for s in cases[r.k]]
        kept = [s for s in own if not any(o != s and o[0] <= s[0] and o[1] >= s[1] and o[2] <= s[2] for o in own)]
        assert sorted(s[:3] for s in r.kept) == sorted(kept)


def test_signatures_compile_and_hold_their_keyword():
    rules = signatures(MARKERS)
    assert len(rules) > 200
    for rule in rules:
        re.compile(rule["pattern"])
        assert re.search(rf"\b{rule['keyword']}\b", rule["pattern"]), rule


def test_every_document_equals_plain_python(spark, tables_dir):
    rows = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    for r in document_licenses(spark, tables_dir).collect():
        at = places(rows[r.doc_id])
        assert (r.n_words, r.n_base) == (len(words(rows[r.doc_id])), len(at))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert r.base_labels == ",".join(sorted({label for *_, label in at}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
