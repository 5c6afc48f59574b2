import gzip
import os

from tests import brute
from wikiflow.jobs import infobox as jobs
from wikiflow.operators import infobox as I
from wikiflow.operators.pages import sorted_values_by_key

# Infobox lines made up for the test: (line, kind, title, template);
# None means the line yields no pair.
CASES = [
    ("Oak,{{Infobox tree|h=3}}", "template", "Oak", "tree"),
    ('Elm,"{{Infobox tree |h=2}}"', "template", "Elm", "tree"),
    ("Ash,{{Infobox|h=1}}", "no_template", None, None),
    ("Fir,{{Infobox |h=1}}", "template", None, None),
    ("Yew,{{Infobox  |h=1}}", "template", "Yew", ""),
    ("Bay,{{Infoboxl |h=1}}", "no_template", None, None),
    ("Rye, town,{{Infobox UK place-name}}", "template", "Rye, town", "UK place"),
    ("Ivy,{{Infobox+vine}}", "template", "Ivy", "vine"),
    ("Box,{{infobox tree}}", "template", None, None),
    ("plain text", "template", None, None),
    ("Tab,{{Infobox\triver|x}}", "template", "Tab", "river"),
    ("Acc,{{Infobox café|x}}", "template", "Acc", "caf"),
    ("  Pad  ,{{Infobox  lake |x}}", "template", "Pad", "lake"),
]


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_golden_lines(spark):
    df = lines_df(spark, [c[0] for c in CASES])
    got = {r.line: (r.kind, r.title, r.template) for r in I.infobox_table(df).collect()}
    for line, kind, title, template in CASES:
        assert got[line] == (kind, title, template), line
        assert brute.infobox(line) == (kind, title, template), line


def test_census_counts_and_empty_input(spark):
    df = lines_df(spark, [c[0] for c in CASES[:10]])
    got = {r.label: r.n for r in I.infobox_census(I.classify_infoboxes(df)).collect()}
    assert got == {"template": 8, "no_template": 2, I.TOTAL_LABEL: 10}
    empty = spark.createDataFrame([], "line string")
    assert I.infobox_census(I.classify_infoboxes(empty)).count() == 0


def test_titles_by_template(spark):
    df = lines_df(spark, [c[0] for c in CASES[:10]])
    got = {r.template: r.titles for r in
           sorted_values_by_key(I.extract_templates(df), "template", "title", "titles").collect()}
    assert got == {"tree": ["Elm", "Oak"], "": ["Yew"], "UK place": ["Rye, town"], "vine": ["Ivy"]}


def test_tables_match_brute_force(spark, tables_dir):
    lines = [r.line for r in jobs.infobox_lines(spark, tables_dir).collect()]
    got = sorted((r.line, r.kind, r.title, r.template)
                 for r in jobs.load_infobox_table(spark, tables_dir).collect())
    assert got == sorted((line, *brute.infobox(line)) for line in lines)
    census = {r.label: r.n for r in jobs.infobox_census_report(spark, tables_dir).collect()}
    assert census[I.TOTAL_LABEL] == len(lines)
    assert census.get("template", 0) + census.get("no_template", 0) == len(lines)
    counts = {r.template: r.n for r in jobs.template_page_counts(spark, tables_dir).collect()}
    titles = {r.template: r.titles for r in jobs.template_titles_report(spark, tables_dir).collect()}
    assert counts == {k: len(v) for k, v in titles.items()}


def test_value_lines_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path / "values")
    back = sorted(r.value for r in jobs.write_value_lines(spark, small_dir, out).collect())
    assert back == sorted(r.title for r in jobs.extract_templates(spark, small_dir).collect())
    files = [f for f in os.listdir(out) if f.endswith(".gz")]
    assert files
    raw = b"".join(gzip.open(os.path.join(out, f)).read() for f in files)
    assert raw.count(b"\r\n") == len(back)
