import glob
import os

from wikiflow import cli


def test_cli_writes_report_lines_and_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "hist")
    cli.main(["categories_per_page_report", "--tables", small_dir, "--out", out])
    lines = [line for f in glob.glob(os.path.join(out, "part-*")) for line in open(f).read().splitlines()]
    assert lines and all(len(line.split(",")) == 2 for line in lines)
    out = str(tmp_path / "top")
    cli.main(["pagerank_top_pages", "--tables", small_dir, "--out", out, "--k", "5"])
    assert spark.read.parquet(out).count() == 5
