"""Typed page table from framed page records, reject handling and page reports.

Only the first ``revision`` of a page is read, with its direct ``timestamp``,
``category`` and ``crosslanguage`` children. An element's text is its own
character data (entities decoded, child elements left out), trimmed of
characters up to U+0020: ``Tr<b>x</b>ees`` reads ``Trees`` and
``<category/>`` reads ``''``. Records that are not well-formed XML are kept
with ``malformed = true`` so that reports can set them apart with a reason
instead of failing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikiflow.functions.dates import age_bucket, as_of_column, parse_day, timestamp_day
from wikiflow.functions.text import simple_lower, strip_control
from wikiflow.operators.framing import attach_offsets, frame_relative

# Every leaf is read as a list of elements, each with a list of its own text
# fragments: a scalar field would keep the last repeated element and a plain
# string would keep child markup.
_LEAF = T.ArrayType(T.StructType([T.StructField("_VALUE", T.ArrayType(T.StringType()))]))


def page_xml_schema(*revision_fields: str) -> T.StructType:
    """What is read of a page record: title, id and these children of its revisions."""
    return T.StructType([
        T.StructField("title", _LEAF),
        T.StructField("id", _LEAF),
        T.StructField("revision", T.ArrayType(T.StructType([T.StructField(f, _LEAF) for f in revision_fields]))),
        T.StructField("_corrupt_record", T.StringType()),
    ])


PAGE_XML_SCHEMA = page_xml_schema("timestamp", "category", "crosslanguage")
_XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
                "columnNameOfCorruptRecord": "_corrupt_record"}

PAGE_COLUMNS = ["dump", "start", "title", "revision_ts", "categories", "crosslanguages",
                "has_revision", "malformed", "page_id"]

#: Requirements a report can place on a page, in the order reasons are given.
REQUIREMENTS = ("revision", "timestamp", "title")


def _element_text(element: Column) -> Column:
    return strip_control(F.concat_ws("", F.coalesce(element["_VALUE"], F.array().cast("array<string>"))))


def _first_text(elements: Column) -> Column:
    first = F.get(elements, 0)
    return F.when(first.isNotNull(), _element_text(first))


def _all_texts(elements: Column) -> Column:
    return F.coalesce(F.transform(elements, _element_text), F.array().cast("array<string>"))


def parse_page_xml(records: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Replace ``xml`` by the typed page fields.

    The XML is parsed once per record (``from_xml`` inside ``explode(array())``
    keeps Catalyst from copying the parse into every later filter).
    """
    others = [c for c in records.columns if c != xml_col]
    parsed = records.select(*others, F.explode(F.array(
        F.from_xml(F.col(xml_col), PAGE_XML_SCHEMA, _XML_OPTIONS))).alias("p"))
    bad = F.col("p._corrupt_record").isNotNull()
    rev = F.get(F.col("p.revision"), 0)
    has_rev = F.col("p.revision").isNotNull() & (F.size("p.revision") > 0)
    good_rev = ~bad & has_rev
    return parsed.select(
        *others,
        F.when(~bad, _first_text(F.col("p.title"))).alias("title"),
        F.when(good_rev, _first_text(rev["timestamp"])).alias("revision_ts"),
        F.when(good_rev, _all_texts(rev["category"])).alias("categories"),
        F.when(good_rev, _all_texts(rev["crosslanguage"])).alias("crosslanguages"),
        F.when(~bad, has_rev).alias("has_revision"),
        bad.alias("malformed"),
        F.when(~bad, _first_text(F.col("p.id"))).alias("page_id"),
    )


def parse_page_text(records: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Replace ``xml`` of usable records by ``title`` and ``wikitext``, the first revision's article text.

    A revision without text gives ``''``. Malformed records and those without a
    title or a revision are left out.
    """
    others = [c for c in records.columns if c != xml_col]
    parsed = records.select(*others, F.explode(F.array(
        F.from_xml(F.col(xml_col), page_xml_schema("text"), _XML_OPTIONS))).alias("p"))
    return (parsed.where(F.col("p._corrupt_record").isNull() & (F.size("p.revision") > 0) & (F.size("p.title") > 0))
            .select(*others, _first_text(F.col("p.title")).alias("title"),
                    F.coalesce(_first_text(F.get(F.col("p.revision"), 0)["text"]), F.lit("")).alias("wikitext")))


def load_pages(chunks: DataFrame) -> DataFrame:
    """Frame page records from dump pieces and parse them: the shared page table.

    Records are parsed before they are joined to their file offsets, so only
    the small parsed fields (not the page text) cross the network there.
    """
    records, offsets = frame_relative(chunks)
    return attach_offsets(parse_page_xml(records), offsets).select(*PAGE_COLUMNS)


def _checked(require: Iterable[str]) -> set[str]:
    require = set(require)
    unknown = require - set(REQUIREMENTS)
    if unknown:
        raise ValueError(f"unknown requirements {sorted(unknown)}; choose from {REQUIREMENTS}")
    return require


def reject_reason(require: Iterable[str] = REQUIREMENTS) -> Column:
    """The first reason a page record is unusable under ``require``, else null."""
    require = _checked(require)
    expr = F.when(F.col("malformed"), F.lit("malformed"))
    if "revision" in require:
        expr = expr.when(~F.col("has_revision"), F.lit("missing_revision"))
    if "timestamp" in require:
        expr = expr.when(F.col("revision_ts").isNull(), F.lit("missing_timestamp"))
    if "title" in require:
        expr = expr.when(F.col("title").isNull(), F.lit("missing_title"))
    return expr


def usable_pages(pages: DataFrame, require: Iterable[str] = REQUIREMENTS) -> DataFrame:
    """Pages that a report needing ``require`` can use (those with no reject reason).

    Written as plain conjunctions so the Parquet scan of a stored page table
    receives them as pushed filters.
    """
    require = _checked(require)
    cond = F.col("malformed") == F.lit(False)
    if "revision" in require:
        cond = cond & (F.col("has_revision") == F.lit(True))
    if "timestamp" in require:
        cond = cond & F.col("revision_ts").isNotNull()
    if "title" in require:
        cond = cond & F.col("title").isNotNull()
    return pages.where(cond)


def page_rejects(pages: DataFrame, require: Iterable[str] = REQUIREMENTS) -> DataFrame:
    """``(dump, start, reason)`` for each page record a report must set apart."""
    return (pages.withColumn("reason", reject_reason(require))
            .where(F.col("reason").isNotNull())
            .select("dump", "start", "reason"))


def category_counts(pages: DataFrame) -> DataFrame:
    """Occurrences of each category (case-sensitive; ``''`` is a key)."""
    return (pages.select(F.explode("categories").alias("category"))
            .groupBy("category").agg(F.count(F.lit(1)).alias("n")))


def category_pairs(pages: DataFrame) -> DataFrame:
    """``(left_category, right_category, n_pages)``: records that carry both categories, the smaller one left.

    Pairs are made inside each record from its few distinct categories.
    """
    sets = pages.select(F.array_sort(F.array_distinct("categories")).alias("c"))
    pairs = F.flatten(F.transform("c", lambda left, i: F.transform(
        F.slice("c", i + 2, F.size("c")),
        lambda right: F.struct(left.alias("left_category"), right.alias("right_category")))))
    return (sets.select(F.inline(pairs)).groupBy("left_category", "right_category")
            .agg(F.count(F.lit(1)).alias("n_pages")))


def crosslanguage_counts(pages: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased cross-language value; the whole value is the key.

    Lower-casing is the Unicode simple case mapping (``İ`` gives ``i``, every
    ``Σ`` gives ``σ``), not Java's context-sensitive full mapping.
    """
    return (pages.select(F.explode("crosslanguages").alias("value"))
            .select(simple_lower(F.col("value")).alias("language"))
            .groupBy("language").agg(F.count(F.lit(1)).alias("n")))


def crosslanguage_code_counts(pages: DataFrame) -> DataFrame:
    """Occurrences per language code: the lower-cased value before its first ``:``."""
    return (pages.select(F.explode("crosslanguages").alias("value"))
            .select(simple_lower(F.substring_index("value", ":", 1)).alias("code"))
            .groupBy("code").agg(F.count(F.lit(1)).alias("n")))


def revisions_per_day(pages: DataFrame) -> DataFrame:
    """Pages per timestamp day, the text before the first ``T``, unvalidated."""
    return (pages.select(timestamp_day(F.col("revision_ts")).alias("day"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("n")))


def size_histogram(pages: DataFrame, list_col: str, size_col: str) -> DataFrame:
    """How many pages have 0, 1, 2, ... values in ``list_col``."""
    return (pages.select(F.coalesce(F.size(list_col), F.lit(0)).cast("long").alias(size_col))
            .groupBy(size_col).agg(F.count(F.lit(1)).alias("n_pages")))


def with_age(pages: DataFrame, as_of=None) -> DataFrame:
    """Add ``age_days`` (null when the day is unknown) and ``age_bucket``."""
    day = parse_day(timestamp_day(F.col("revision_ts")))
    return (pages.withColumn("age_days", F.datediff(as_of_column(as_of), day).cast("int"))
            .withColumn("age_bucket", age_bucket(F.col("age_days"))))


def sorted_values_by_key(df: DataFrame, key: str, value: str, out: str,
                         salt_buckets: int = 32) -> DataFrame:
    """One row per ``key`` with all its ``value``s ascending, duplicates kept.

    The output row of a key holds all its values, so a hot key is one row by
    definition; the work before it is spread. Values are first sorted in
    ``salt_buckets`` hash slices per key, in parallel; the final task only
    concatenates those sorted runs, which the array sort merges in near-linear
    time. For unbounded keys, write the long ``(key, value)`` form instead.
    """
    slices = (df.groupBy(key, (F.abs(F.xxhash64(value)) % salt_buckets).alias("_slice"))
              .agg(F.array_sort(F.collect_list(value)).alias("_run")))
    return slices.groupBy(key).agg(F.array_sort(F.flatten(F.collect_list("_run"))).alias(out))


def dump_quality(pages: DataFrame) -> DataFrame:
    """Per dump: framed records, records per reject reason, usable records."""
    reason = reject_reason(REQUIREMENTS)
    counts = [F.count(F.lit(1)).alias("n_records")]
    for r in ("malformed", "missing_revision", "missing_timestamp", "missing_title"):
        counts.append(F.count(F.when(reason == r, 1)).alias(f"n_{r}"))
    counts.append(F.count(F.when(reason.isNull(), 1)).alias("n_usable"))
    return pages.groupBy("dump").agg(*counts)


def repeated_titles(pages: DataFrame) -> DataFrame:
    """Titles held by two or more well-formed records, with record and dump counts."""
    return (pages.where(~F.col("malformed") & F.col("title").isNotNull())
            .groupBy("title")
            .agg(F.count(F.lit(1)).alias("n_records"), F.countDistinct("dump").alias("n_dumps"))
            .where(F.col("n_records") >= 2))
