"""The written forms of the reports: unquoted lines in the documented shapes."""

import glob
import os

from wikiflow.jobs import graph, infobox, pages


def _lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        out += open(f, encoding="utf-8").read().splitlines()
    return out


def test_category_and_histogram_lines(spark, small_dir, tmp_path):
    out = str(tmp_path / "cats")
    rows = {r.category: r.n for r in pages.category_usage_report(spark, small_dir, out=out).collect()}
    lines = _lines(out)
    assert len(lines) == len(rows)
    assert lines == sorted(lines, key=lambda s: s.rsplit(",", 1)[0].encode())
    assert all(rows[line.rsplit(",", 1)[0]] == int(line.rsplit(",", 1)[1]) for line in lines)
    out = str(tmp_path / "hist")
    pages.categories_per_page_report(spark, small_dir, out=out)
    assert all(len(line.split(",")) == 2 for line in _lines(out))


def test_single_file_reports(spark, small_dir, tmp_path):
    out = str(tmp_path / "census")
    rows = infobox.infobox_census_report(spark, small_dir, out=out).collect()
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(f"{r.label}\t{r.n}" for r in rows)
    out = str(tmp_path / "langs")
    pages.crosslanguage_report(spark, small_dir, out=out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1


def test_rank_and_title_list_lines(spark, small_dir, tmp_path):
    out = str(tmp_path / "ranks")
    groups = graph.pagerank_report(spark, small_dir, out=out).orderBy("position").collect()
    lines = _lines(out)
    assert lines == [f"{g.rank_int}\t{','.join(g.titles)}" for g in groups]
    out = str(tmp_path / "ages")
    pages.page_age_buckets(spark, small_dir, out=out)
    assert any(d.startswith("age_bucket=") for d in os.listdir(out))
