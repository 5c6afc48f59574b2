import gzip
import os
import random

import pandas as pd
from pyspark.sql import functions as F
from wikiflow.plans.ordering import with_position
from wikiflow.plans.scan import next_non_null, running_total


def test_blocked_scans_match_a_plain_scan(spark):
    rnd = random.Random(7)
    rows = []
    for key in ("a", "b"):
        pos = 0
        for _ in range(300):
            pos += rnd.choice([1, 1, 1, 2, 5])
            rows.append((key, pos, rnd.randint(0, 9), rnd.choice([None, None, None, rnd.randint(0, 99)])))
    df = spark.createDataFrame(rows, "k string, p long, v long, x long")
    got = next_non_null(running_total(df, ["k"], "p", "v", "tot", block=4, levels=2),
                        ["k"], "p", "x", "nxt", block=3, levels=2).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "p", "v", "x"]).sort_values(["k", "p"])
    pdf["tot"] = pdf.groupby("k").v.cumsum() - pdf.v
    pdf["nxt"] = pdf.groupby("k").x.transform(lambda s: s[::-1].shift(1).ffill()[::-1])
    m = pdf.merge(got, on=["k", "p"], suffixes=("", "_g"))
    assert len(m) == len(pdf)
    assert (m.tot == m.tot_g).all()
    assert ((m.nxt == m.nxt_g) | (m.nxt.isna() & m.nxt_g.isna())).all()


def test_with_position_is_a_total_numbering(spark):
    rows = [(i % 7, f"t{i % 13}") for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b string").repartition(5)
    got = with_position(df, [F.desc("a"), F.asc("b")]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 501))
    assert [(r.a, r.b) for r in got] == sorted(rows, key=lambda r: (-r[0], r[1]))


def test_combined_scan_equals_separate_scans(spark):
    from wikiflow.plans.scan import ordered_scan
    rows = [("k", p, p % 4, None if p % 5 else p) for p in range(0, 200, 1)]
    df = spark.createDataFrame(rows, "k string, p long, v long, x long")
    both = ordered_scan(df, ["k"], "p", {"v": "tot"}, {"x": "nxt"}, block=3, levels=2)
    sep = next_non_null(running_total(df, ["k"], "p", "v", "tot", block=7, levels=1),
                        ["k"], "p", "x", "nxt", block=2, levels=3)
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, sep.collect()))


def test_levels_keep_windows_small():
    from wikiflow.plans.scan import levels_for
    assert [levels_for(n, 4) for n in (0, 4, 5, 16, 17, 64, 65)] == [0, 0, 1, 1, 2, 2, 3]
