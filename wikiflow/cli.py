"""Command line: run one report over a folder of tables and write it.

    spark-submit --py-files wikiflow.zip wikiflow/cli.py category_usage_report \
        --tables s3://bucket/wiki/ --out s3://bucket/out/categories
    python -m wikiflow.cli cooccurrence_report --tables ./tables --out ./pairs --window 3

Reports that have a written form (the nine classic reports) write unquoted
lines to ``--out``; any other job writes its rows as Parquet there.
"""

from __future__ import annotations

import argparse
import inspect

from wikiflow.jobs import corpus, graph, infobox, pages, state
from wikiflow.session import get_spark

JOBS = {
    name: fn
    for module in (pages, infobox, graph, state, corpus)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wikiflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--window", type=int, help="token distance for co-occurrence jobs")
    parser.add_argument("--as-of", help="as-of day (YYYY-MM-DD) for page-age jobs")
    parser.add_argument("--k", type=int, help="list size for top-k jobs")
    args = parser.parse_args(argv)

    spark = get_spark(f"wikiflow-{args.job}")
    fn = JOBS[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    for name, value in (("window", args.window), ("as_of", args.as_of), ("k", args.k)):
        if value is not None and name in params:
            kwargs[name] = value
    if "out" in params:
        fn(spark, args.tables, out=args.out, **kwargs)
    else:
        fn(spark, args.tables, **kwargs).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
