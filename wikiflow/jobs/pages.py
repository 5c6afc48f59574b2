"""Page reports over a folder of tables holding ``dump_chunks``.

Every job takes ``(spark, tables_dir)`` plus its parameters and returns a
DataFrame; jobs that the command line runs as reports also accept ``out`` to
write their report lines. The parsed page table is built once per input and
stored (see :func:`pages_table`); every page report starts from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.operators import pages as P
from wikiflow.operators.framing import attach_offsets, frame_records, frame_relative
from wikiflow.operators.sinks import write_report
from wikiflow.operators.sketches import approx_quantiles, heavy_hitters
from wikiflow.operators.wikitext import parse_wikitext as parse_text
from wikiflow.plans.storage import exists, stored_table, work_dir
from wikiflow.sources import files
from wikiflow.sources.tables import read_table, table_path

#: Default as-of day for age reports: the dumps' export date, so that ages
#: do not change from one run to the next.
DUMP_DATE = dt.date(2013, 4, 1)
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _dump_source(spark: SparkSession, tables_dir: str) -> tuple[str, bool]:
    """The dump input and whether it is the stored table (else raw XML files)."""
    table = table_path(tables_dir, "dump_chunks")
    if exists(spark, table):
        return table, True
    return f"{tables_dir.rstrip('/')}/dump_chunks", False


def dump_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump pieces: the stored ``dump_chunks`` table, or raw XML dump files in a
    folder named ``dump_chunks`` (read by the splittable dump-file reader)."""
    path, stored = _dump_source(spark, tables_dir)
    if stored:
        return read_table(spark, tables_dir, "dump_chunks", spread=True)
    return files.read_dump_files(spark, path)


def frame_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(dump, start, xml)``: page records cut from the dump files."""
    return frame_records(dump_chunks(spark, tables_dir))


def read_dump_files(spark: SparkSession, folder: str, split_bytes: int | None = None) -> DataFrame:
    """``(path, start, xml)``: page records of all dump files in ``folder`` and the folders below it.

    ``path`` is a file's path below ``folder``. Files may be compressed; plain
    ones are cut for reading at ``split_bytes``, which changes no row.
    """
    pieces = files.read_dump_files(files.with_split_size(spark, split_bytes), folder, root=folder)
    return frame_records(pieces).withColumnRenamed("dump", "path")


def pages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed page table, written once per input and shared by all page reports."""
    path = work_dir(spark, "pages", [_dump_source(spark, tables_dir)[0]])
    return stored_table(spark, path, lambda: P.load_pages(dump_chunks(spark, tables_dir)))


def load_pages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dump, start, title, revision_ts, categories, crosslanguages, has_revision, malformed``."""
    return pages_table(spark, tables_dir).drop("page_id")


def parse_wikitext(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(dump, start, title, links, categories, templates)`` as the text of each usable page writes them.

    Stock dumps keep these only in the text. The table is written once per input;
    :func:`wikiflow.operators.pages.category_counts` takes it as it is, and
    :func:`wikiflow.operators.wikitext.text_edges` makes it a link graph.
    """
    def build() -> DataFrame:
        records, offsets = frame_relative(dump_chunks(spark, tables_dir))
        return (attach_offsets(parse_text(P.parse_page_text(records)), offsets)
                .select("dump", "start", "title", "links", "categories", "templates"))

    return stored_table(spark, work_dir(spark, "wikitext", [_dump_source(spark, tables_dir)[0]]), build)


def page_rejects(spark: SparkSession, tables_dir: str, require=P.REQUIREMENTS,
                 quarantine: str | None = None) -> DataFrame:
    """``(dump, start, reason)`` of records a report needing ``require`` sets apart.

    With ``quarantine``, the rejects are also written there with their raw
    record text, for inspection; bad records never fail the job.
    """
    rejects = P.page_rejects(pages_table(spark, tables_dir), require)
    if quarantine:
        raw = frame_page_records(spark, tables_dir)
        rejects.join(raw, ["dump", "start"]).write.mode("overwrite").parquet(quarantine)
    return rejects


def dump_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump: framed records, records per reject reason, usable records."""
    return P.dump_quality(pages_table(spark, tables_dir))


def _with_revision(spark, tables_dir) -> DataFrame:
    return P.usable_pages(pages_table(spark, tables_dir), ("revision",))


def category_usage_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(category, n)``: occurrences of each category on first revisions of usable pages."""
    result = P.category_counts(_with_revision(spark, tables_dir))
    if out:
        write_report(result, out, ["category", "n"], ",", order_by=["category"])
    return result


def category_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(left_category, right_category, n_pages)``: categories that share usable page records."""
    return P.category_pairs(_with_revision(spark, tables_dir))


def crosslanguage_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(language, n)``: occurrences of each lower-cased cross-language value."""
    result = P.crosslanguage_counts(_with_revision(spark, tables_dir))
    if out:
        write_report(result, out, ["language", "n"], ",", order_by=["language"], single_file=True)
    return result


def crosslanguage_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(code, n)``: cross-language occurrences per language code (``fr:Orme`` counts for ``fr``)."""
    return P.crosslanguage_code_counts(_with_revision(spark, tables_dir))


def revisions_per_day_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(day, n)``: usable pages per timestamp day as written in the dump."""
    pages = P.usable_pages(pages_table(spark, tables_dir), ("revision", "timestamp"))
    result = P.revisions_per_day(pages)
    if out:
        write_report(result, out, ["day", "n"], ",", order_by=["day"])
    return result


def categories_per_page_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(n_categories, n_pages)``: histogram of category elements per usable page."""
    result = P.size_histogram(_with_revision(spark, tables_dir), "categories", "n_categories")
    if out:
        write_report(result, out, ["n_categories", "n_pages"], ",", order_by=["n_categories"])
    return result


def crosslanguage_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(n_crosslanguages, n_pages)``: histogram of cross-language values per usable page."""
    return P.size_histogram(_with_revision(spark, tables_dir), "crosslanguages", "n_crosslanguages")


def page_age_buckets(spark: SparkSession, tables_dir: str, as_of=DUMP_DATE,
                     out: str | None = None) -> DataFrame:
    """``(dump, start, title, age_days, age_bucket)`` of pages with title, revision and timestamp.

    With ``out`` the rows are written partitioned by ``age_bucket``: the
    scalable form of the age report, whatever the size of a bucket.
    """
    pages = P.usable_pages(pages_table(spark, tables_dir))
    result = P.with_age(pages, as_of).select("dump", "start", "title", "age_days", "age_bucket")
    if out:
        result.write.mode("overwrite").partitionBy("age_bucket").parquet(out)
    return result


def age_bucket_counts(spark: SparkSession, tables_dir: str, as_of=DUMP_DATE) -> DataFrame:
    """``(age_bucket, n)``: usable pages per age range."""
    return (page_age_buckets(spark, tables_dir, as_of)
            .groupBy("age_bucket").agg(F.count(F.lit(1)).alias("n")))


def page_age_report(spark: SparkSession, tables_dir: str, as_of=DUMP_DATE,
                    out: str | None = None) -> DataFrame:
    """``(age_bucket, titles)``: sorted titles per age range."""
    result = P.sorted_values_by_key(page_age_buckets(spark, tables_dir, as_of),
                                    "age_bucket", "title", "titles")
    if out:
        write_report(result, out, ["age_bucket", "titles"], ",", order_by=["age_bucket"])
    return result


def approx_page_age_quantiles(spark: SparkSession, tables_dir: str, as_of=DUMP_DATE,
                              probabilities=QUANTILES) -> DataFrame:
    """``(q, age_days)``: approximate quantiles of known page ages (rank error <= 0.01%)."""
    ages = page_age_buckets(spark, tables_dir, as_of)
    return (approx_quantiles(ages, "age_days", probabilities)
            .select("q", F.col("value").cast("int").alias("age_days")))


def _titled(spark, tables_dir) -> DataFrame:
    return P.usable_pages(pages_table(spark, tables_dir), ("revision", "title"))


def category_titles_index(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(category, titles)``: sorted titles of usable pages per category occurrence."""
    pairs = _titled(spark, tables_dir).select(F.explode("categories").alias("category"), "title")
    result = P.sorted_values_by_key(pairs, "category", "title", "titles")
    if out:
        write_report(result, out, ["category", "titles"], ",", order_by=["category"])
    return result


def category_age_profile(spark: SparkSession, tables_dir: str, as_of=DUMP_DATE) -> DataFrame:
    """``(category, age_bucket, n)``: category occurrences per age range of their pages."""
    pages = P.with_age(P.usable_pages(pages_table(spark, tables_dir)), as_of)
    return (pages.select(F.explode("categories").alias("category"), "age_bucket")
            .groupBy("category", "age_bucket").agg(F.count(F.lit(1)).alias("n")))


def repeated_page_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, n_records, n_dumps)`` for titles held by several page records."""
    return P.repeated_titles(pages_table(spark, tables_dir))


def approx_top_categories(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """``(category, n_est)``: categories used at least ``phi`` of the time, from task-local summaries."""
    occurrences = _with_revision(spark, tables_dir).select(F.explode("categories").alias("category"))
    return heavy_hitters(occurrences, ["category"], phi)
