"""Infobox reports over the ``infobox_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.operators import infobox as I
from wikiflow.operators.pages import sorted_values_by_key
from wikiflow.operators.sinks import read_values, write_report, write_values
from wikiflow.plans.storage import stored_table, work_dir
from wikiflow.session import scratch_path
from wikiflow.sources.tables import line_table_path, read_line_table


def infobox_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infobox export lines, from the stored table or from text files."""
    return read_line_table(spark, tables_dir, "infobox_lines")


def classify_infoboxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line, kind)``: each line labelled ``template`` or ``no_template``."""
    return I.classify_infoboxes(infobox_lines(spark, tables_dir))


def extract_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, template)`` of the first named infobox per line."""
    return I.extract_templates(infobox_lines(spark, tables_dir))


def load_infobox_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(line, kind, title, template)``: every line parsed once, stored for later reports."""
    if out:
        I.infobox_table(infobox_lines(spark, tables_dir)).write.mode("overwrite").parquet(out)
        return spark.read.parquet(out)
    path = work_dir(spark, "infobox", [line_table_path(spark, tables_dir, "infobox_lines")])
    return stored_table(spark, path, lambda: I.infobox_table(infobox_lines(spark, tables_dir)))


def infobox_attributes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(title, template, position, name, value)``: infobox parameters as a table of facts, written to ``out``."""
    facts = I.infobox_attributes(infobox_lines(spark, tables_dir))
    if out:
        facts.write.mode("overwrite").parquet(out)
        return spark.read.parquet(out)
    return facts


def infobox_census_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(label, n)``: lines with and without a template name, and all lines."""
    result = I.infobox_census(classify_infoboxes(spark, tables_dir))
    if out:
        write_report(result, out, ["label", "n"], "\t", order_by=["label"], single_file=True)
    return result


def template_titles_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(template, titles)``: sorted titles of the lines using each template name."""
    result = sorted_values_by_key(extract_templates(spark, tables_dir), "template", "title", "titles")
    if out:
        write_report(result, out, ["template", "titles"], ",", order_by=["template"])
    return result


def template_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(template, n)``: lines per template name."""
    return I.template_counts(extract_templates(spark, tables_dir))


def write_value_lines(spark: SparkSession, tables_dir: str, out: str | None = None,
                      compression: str | None = "gzip") -> DataFrame:
    """Export the extracted titles as CR LF value lines and read the folder back as ``value``."""
    out = out or scratch_path(spark, "value-lines")
    write_values(extract_templates(spark, tables_dir), "title", out, compression, mode="overwrite")
    return read_values(spark, out).select(F.col("value"))


# ---- the same reports in DuckDB SQL over the infobox_lines table --------------
# RE2 has no vertical tab in \s, so whitespace is spelled out; trimming removes
# characters up to U+0020 at both ends.

_WS = r"[ \t\n\x0B\f\r]"
_TRIM_RE = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_NAMELESS_RE = r"\{\{Infobox(\||l" + _WS + r"[^0-9A-Za-z_+])"
_NAMED_RE = r'(?s)^(.*?),"?\{\{Infobox[ \t\n\x0B\f\r+]([0-9A-Za-z_ \t\n\x0B\f\r]+)'

LOAD_INFOBOX_TABLE_SQL = f"""
SELECT line,
       CASE WHEN regexp_matches(line, '{_NAMELESS_RE}') THEN 'no_template' ELSE 'template' END AS kind,
       CASE WHEN regexp_matches(line, '{_NAMED_RE}')
            THEN regexp_replace(regexp_extract(line, '{_NAMED_RE}', 1), {_TRIM_RE}, '', 'g') END AS title,
       CASE WHEN regexp_matches(line, '{_NAMED_RE}')
            THEN regexp_replace(regexp_extract(line, '{_NAMED_RE}', 2), {_TRIM_RE}, '', 'g') END AS template
FROM infobox_lines
"""

CLASSIFY_INFOBOXES_SQL = f"SELECT line, kind FROM ({LOAD_INFOBOX_TABLE_SQL})"

EXTRACT_TEMPLATES_SQL = f"SELECT title, template FROM ({LOAD_INFOBOX_TABLE_SQL}) WHERE title IS NOT NULL"

INFOBOX_CENSUS_SQL = f"""
SELECT kind AS label, count(*) AS n FROM ({LOAD_INFOBOX_TABLE_SQL}) GROUP BY kind
UNION ALL
SELECT 'Total pages with Infobox' AS label, count(*) AS n FROM infobox_lines HAVING count(*) > 0
"""

TEMPLATE_PAGE_COUNTS_SQL = f"SELECT template, count(*) AS n FROM ({EXTRACT_TEMPLATES_SQL}) GROUP BY template"

TEMPLATE_TITLES_SQL = f"""
SELECT template, list_sort(list(title)) AS titles FROM ({EXTRACT_TEMPLATES_SQL}) GROUP BY template
"""

VALUE_LINES_SQL = f"SELECT title AS value FROM ({EXTRACT_TEMPLATES_SQL})"
