"""Find the licenses that texts name: ordered signatures behind a keyword filter, overlaps resolved by containment.

A text is read as lower-cased words. Of some two hundred signatures (see
:mod:`wikiflow.llm.license_rules`) only those are tried whose keyword is among
the words, so most texts cost one set intersection. What is found are spans of
words. A span inside another one is dropped unless its signature has the higher
priority: ``cc by nc 4 0`` is not also ``cc by``. Everything is SQL expressions
on the row itself, without a shuffle.
"""

from __future__ import annotations

import json
import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.llm import license_rules
from wikiflow.sources.tables import read_table

#: Phrases that are counted at every place, whatever else is found there, and the label each gives.
MARKERS = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: How sure a signature makes it that the text is licensed that way, by priority: texts and tags, names, hints, markers.
CERTAINTY = (1.0, 0.8, 0.5, 0.5)
_OTHER = "".join(map(chr, range(128))).translate(str.maketrans("", "", string.digits + string.ascii_letters))
_BEGIN, _END = "\x02", "\x03"  # cannot be in a text that has been cut into words
_RULE = "keyword string, label string, pattern string, priority int, marker boolean"
_SPAN = "array<struct<first: int, last: int, priority: int, label: string, marker: boolean>>"


def signatures(markers: dict[str, str]) -> list[dict]:
    """All signatures in order of priority, the ``markers`` last."""
    rules = []
    for priority, lines in enumerate((license_rules.TEXTS, license_rules.NAMES, license_rules.HINTS)):
        for keyword, label, pattern in (line.split(" ", 2) for line in lines.strip().splitlines()):
            rules.append((keyword, label, pattern.replace("~", "(?:version |v ?)?"), priority, False))
    for tag in license_rules.TAGS.lower().split():
        rules.append(("spdx", tag, "spdx license identifier " + re.sub("[^a-z0-9]", " ", tag), 0, False))
    # a marker's longest word stands for it
    rules += [(max(phrase.split(), key=len), label, phrase, 3, True) for phrase, label in markers.items()]
    return [dict(zip(("keyword", "label", "pattern", "priority", "marker"), (k, n, f" (?:{p})(?= )", *rest))) for k, n, p, *rest in rules]


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, rule: Column) -> Column:
    """Where ``rule`` matches in ``text``: first and last word of each match, found by marking both in the text."""
    def places(marked: Column) -> Column:
        at = lambda words, mark, less: F.filter(F.transform(words, lambda w, k: F.when(w.contains(mark), k - less)), lambda k: k.isNotNull())
        spans = _bound(F.split(marked, " "), lambda words: F.zip_with(at(words, _BEGIN, 0), at(words, _END, 1), lambda first, last: F.struct(
            first.alias("first"), last.alias("last"), rule["priority"].alias("priority"), rule["label"].alias("label"), rule["marker"].alias("marker"))))
        return F.when(marked.contains(_BEGIN), spans).otherwise(F.array().cast(_SPAN))

    return _bound(F.regexp_replace(text, rule["pattern"], F.lit(f"{_BEGIN}$0{_END}")), places)


def _outermost(spans: Column) -> Column:
    """The spans that lie in no other one of the same or a higher priority; of equal spans the first stays.

    In order of their begin, the longer first, a span lies in an earlier one
    exactly if one of those reaches as far.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["first"], (-s["last"]).alias("back"), s["priority"], s["label"], s["marker"])))
    levels = range(len(CERTAINTY))
    start = F.struct(F.array(*[F.lit(-1)] * len(levels)).alias("reach"), F.array().cast(_SPAN).alias("kept"))

    def step(state: Column, s: Column) -> Column:
        last = -s["back"]
        inside = F.array_max(F.slice(state["reach"], 1, s["priority"] + 1)) >= last
        reach = F.array(*(F.when(s["priority"] == k, F.greatest(state["reach"][k], last)).otherwise(state["reach"][k]) for k in levels))
        span = F.struct(s["first"].alias("first"), last.alias("last"), s["priority"].alias("priority"), s["label"].alias("label"), s["marker"].alias("marker"))
        return F.struct(reach.alias("reach"), F.when(inside, state["kept"]).otherwise(F.array_append(state["kept"], span)).alias("kept"))

    return F.aggregate(ordered, start, step, lambda state: state["kept"])


def find_licenses(docs: DataFrame, markers: dict[str, str] = MARKERS) -> DataFrame:
    """Replace ``text`` of ``docs`` by ``n_words``, ``licenses`` and ``marked``.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. ``licenses`` and ``marked`` list spans with the numbers of their
    ``first`` and ``last`` word (from 0), ``priority`` and ``label``: those that
    lie in no other, and every place of a marker. Null and empty texts have no
    words and no spans; all rows stay, and columns named like a result are
    replaced.
    """
    rules = signatures(markers)
    table = F.from_json(F.lit(json.dumps(rules)), f"array<struct<{_RULE.replace(' ', ':').replace(',:', ',')}>>")
    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase + _OTHER, string.ascii_lowercase + " " * len(_OTHER)), " "), "")
    keywords = F.split(F.lit(" ".join(sorted({r["keyword"] for r in rules}))), " ")
    kept = docs.drop("n_words", "licenses", "marked")
    cut = kept.select(*(c for c in kept.columns if c != "text"), words.alias("_words"))
    cut = cut.withColumn("_keys", F.array_intersect("_words", keywords))
    found = _bound(F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" ")), lambda text: F.flatten(F.transform(
        F.filter(table, lambda rule: F.array_contains(F.col("_keys"), rule["keyword"])), lambda rule: _spans(text, rule))))
    spans = F.when(F.size("_keys") > 0, found).otherwise(F.array().cast(_SPAN))
    return (cut.withColumn("_found", spans)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("licenses", F.when(F.size("_found") > 1, _outermost(F.col("_found"))).otherwise(F.col("_found")))
            .withColumn("marked", F.filter("_found", lambda s: s["marker"]))
            .drop("_words", "_keys", "_found"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses of every document: labels, the markers' places, and how sure the surest signature is."""
    found = find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    names = lambda spans: F.transform(spans, lambda s: s["label"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.transform("marked", lambda s: s["first"])
    sure = F.transform("licenses", lambda s: F.element_at(F.array(*map(F.lit, CERTAINTY)), s["priority"] + 1))
    return found.select(
        "doc_id", "n_words", F.size("marked").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        listed(names("marked")).alias("base_labels"), listed(F.concat(names("licenses"), names("marked"))).alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"))
