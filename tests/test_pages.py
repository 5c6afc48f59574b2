import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute
from wikiflow.jobs import pages as jobs
from wikiflow.operators import pages as P
from wikiflow.operators.framing import frame_records

# A small dump made up for the test, cut off on purpose, with the awkward
# cases of real exports (bare "&", missing revision, markup inside text).
DUMP = """<mediawiki>
  <siteinfo><sitename>ignored</sitename></siteinfo>
  <page>
    <title> Oak </title>
    <revision>
      <timestamp>2013-03-01T10:00:00Z</timestamp>
      <category>
        Trees
      </category>
      <crosslanguage>DE</crosslanguage>
      <category>Trees</category>
      <category>Wood &amp; bark</category>
      <crosslanguage> de </crosslanguage>
    </revision>
  </page>
  <page><title>Rye, town</title><revision><timestamp>2013-03-01T23:59:59-08:00</timestamp></revision></page>
  <page>
    <title>Elm</title>
    <revision><timestamp>2012-04-01T00:00:00Z</timestamp><category>trees</category><category/><crosslanguage>fr:Orme</crosslanguage></revision>
    <revision><timestamp>2013-01-01T00:00:00Z</timestamp><category>Second</category></revision>
  </page>
  <page><title>Ash</title><revision><timestamp>soon</timestamp><category>Tr<b>x</b>ees</category></revision></page>
  <page><title>Fir</title><revision><category>Trees</category></revision></page>
  <page><title>NoRevision</title></page>
  <page><title>Broken</title><revision><category>a & b</category></revision></page>
  <page id="9"><title>HasAttribute</title><revision/></page>
  <page><title>Cut</title><revision/>
"""


def chunk_frame(spark, text, sizes=None, dump="d.xml"):
    """Cut ``text`` into pieces at line ends (or at the given sizes) as a chunks table."""
    if sizes is None:
        pieces = text.splitlines(keepends=True)
    else:
        pieces, i = [], 0
        for n in sizes:
            pieces.append(text[i:i + n])
            i += n
        pieces.append(text[i:])
    return spark.createDataFrame([(dump, k, p) for k, p in enumerate(pieces)],
                                 "dump string, chunk_no long, text string")


def golden_pages(spark, **kw):
    return P.load_pages(chunk_frame(spark, DUMP, **kw))


def test_golden_framing_skips_attribute_and_cut_pages(spark):
    recs = frame_records(chunk_frame(spark, DUMP)).collect()
    assert len(recs) == 7
    assert sorted(r.start for r in recs) == [s for s, _ in brute.frame(DUMP)]
    assert not any("HasAttribute" in r.xml or "Cut" in r.xml for r in recs)


@pytest.mark.parametrize("seed, longest", [(1, 1), (2, 3), (3, 8), (4, 40), (5, 40)])
def test_framing_does_not_depend_on_piece_boundaries(spark, seed, longest):
    rnd = random.Random(seed)
    text = DUMP + "<page><page></page></page></pa<page>x</page><pag"
    cuts = [rnd.randint(1, longest) for _ in range(len(text))]
    got = sorted((r.start, r.xml) for r in frame_records(chunk_frame(spark, text, sizes=cuts)).collect())
    assert got == brute.frame(text)


def test_framing_keeps_nothing_in_executor_memory(spark):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    frame_records(chunk_frame(spark, DUMP, sizes=[7] * len(DUMP))).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_golden_page_fields(spark):
    rows = {r.title: r for r in golden_pages(spark).collect() if r.title}
    oak = rows["Oak"]
    assert oak.categories == ["Trees", "Trees", "Wood & bark"]
    assert oak.crosslanguages == ["DE", "de"]
    assert rows["Elm"].categories == ["trees", ""]
    assert rows["Elm"].revision_ts == "2012-04-01T00:00:00Z"
    assert rows["Ash"].categories == ["Trees"]
    assert rows["Fir"].revision_ts is None
    assert rows["NoRevision"].has_revision is False
    bad = [r for r in golden_pages(spark).collect() if r.malformed]
    assert len(bad) == 1 and bad[0].title is None


def test_golden_reports(spark):
    pages = golden_pages(spark)
    with_rev = P.usable_pages(pages, ("revision",))
    langs = {r.language: r.n for r in P.crosslanguage_counts(with_rev).collect()}
    assert langs == {"de": 2, "fr:orme": 1}
    codes = {r.code: r.n for r in P.crosslanguage_code_counts(with_rev).collect()}
    assert codes == {"de": 2, "fr": 1}
    days = {r.day: r.n for r in P.revisions_per_day(P.usable_pages(pages, ("revision", "timestamp"))).collect()}
    assert days == {"2013-03-01": 2, "2012-04-01": 1, "soon": 1}
    cats = {r.category: r.n for r in P.category_counts(with_rev).collect()}
    assert cats == {"Trees": 4, "trees": 1, "Wood & bark": 1, "": 1}
    hist = {r.n_categories: r.n_pages for r in P.size_histogram(with_rev, "categories", "n_categories").collect()}
    assert hist == {0: 1, 1: 2, 2: 1, 3: 1}
    reasons = {r.reason for r in P.page_rejects(pages).collect()}
    assert reasons == {"malformed", "missing_revision", "missing_timestamp"}
    aged = P.with_age(P.usable_pages(pages), dt.date(2013, 4, 1))
    buckets = {r.title: r.age_bucket for r in aged.collect()}
    assert buckets == {"Oak": "Recent", "Rye, town": "Recent", "Elm": "One year and old", "Ash": "Date Unknown"}


def test_age_bucket_boundaries(spark):
    as_of = dt.date(2013, 4, 1)
    rows = []
    for low in brute.AGE_RANGES:
        for age in (low - 1, low):
            rows.append((f"t{age}", (as_of - dt.timedelta(days=age)).isoformat() + "T00:00:00Z", age))
    rows += [("soon", "soon", None), ("feb30", "2013-02-30T00:00:00Z", None),
             ("short", "2013-3-1T00:00:00Z", 31), ("future", "2013-04-02T00:00:00Z", -1),
             ("yy", "13-03-01T00:00:00Z", None), ("spaced", " 2013-03-01", None)]
    df = spark.createDataFrame([(t, ts) for t, ts, _ in rows], "title string, revision_ts string")
    got = {r.title: (r.age_days, r.age_bucket) for r in P.with_age(df, as_of).collect()}
    for title, _, age in rows:
        assert got[title] == (age, brute.age_bucket(age)), title
    assert got["short"] == (31, "Recent")
    assert got["feb30"] == (None, "Date Unknown")


def test_pages_table_matches_brute_force(spark, tables_dir):
    chunks = spark.read.parquet(f"{tables_dir}/dump_chunks.parquet")
    expected = brute.pages_from_chunks(chunks.select("dump", "chunk_no", "text").collect())
    got = {(r.dump, r.start): r.asDict() for r in P.load_pages(chunks).collect()}
    assert len(got) == len(expected)
    for e in expected:
        g = got[(e["dump"], e["start"])]
        assert g["malformed"] == e["malformed"], e["xml"][:200]
        for col in ("title", "revision_ts", "categories", "crosslanguages", "has_revision"):
            assert g[col] == e[col], (col, e["xml"][:300])


@pytest.mark.parametrize("block", [1024, 3])
def test_framing_matches_brute_force(spark, tables_dir, block):
    chunks = spark.read.parquet(f"{tables_dir}/dump_chunks.parquet")
    pdf = chunks.toPandas().sort_values(["dump", "chunk_no"])
    expected = sorted((d, s, x) for d, g in pdf.groupby("dump") for s, x in brute.frame("".join(g.text)))
    # block 3 runs the offsets and next-tag scans through several blocking levels
    got = sorted(tuple(r) for r in frame_records(chunks, block=block).collect())
    assert got == expected


def test_page_reports_follow_the_page_table(spark, tables_dir):
    pages = jobs.pages_table(spark, tables_dir).toPandas()
    ok = pages[~pages.malformed & pages.has_revision.eq(True)]
    exp_cats = pd.Series([c for cs in ok.categories for c in cs]).value_counts().to_dict()
    got = {r.category: r.n for r in jobs.category_usage_report(spark, tables_dir).collect()}
    assert got == exp_cats
    exp_lang = pd.Series([c.lower() for cs in ok.crosslanguages for c in cs], dtype=object).value_counts().to_dict()
    assert {r.language: r.n for r in jobs.crosslanguage_report(spark, tables_dir).collect()} == exp_lang
    with_ts = ok[ok.revision_ts.notna()]
    exp_days = with_ts.revision_ts.str.split("T").str[0].value_counts().to_dict()
    assert {r.day: r.n for r in jobs.revisions_per_day_report(spark, tables_dir).collect()} == exp_days
    hist = {r.n_categories: r.n_pages for r in jobs.categories_per_page_report(spark, tables_dir).collect()}
    assert sum(k * v for k, v in hist.items()) == sum(exp_cats.values())
    assert sum(hist.values()) == len(ok)
    quality = jobs.dump_quality_summary(spark, tables_dir).collect()
    for q in quality:
        assert q.n_records == q.n_malformed + q.n_missing_revision + q.n_missing_timestamp \
            + q.n_missing_title + q.n_usable


def test_age_reports_agree(spark, tables_dir):
    counts = {r.age_bucket: r.n for r in jobs.age_bucket_counts(spark, tables_dir).collect()}
    report = {r.age_bucket: r.titles for r in jobs.page_age_report(spark, tables_dir).collect()}
    assert counts == {k: len(v) for k, v in report.items()}
    assert all(v == sorted(v) for v in report.values())
    rows = jobs.page_age_buckets(spark, tables_dir).toPandas()
    for age, bucket in zip(rows.age_days, rows.age_bucket):
        assert bucket == brute.age_bucket(None if pd.isna(age) else int(age))
    q = {r.q: r.age_days for r in jobs.approx_page_age_quantiles(spark, tables_dir).collect()}
    ages = sorted(int(a) for a in rows.age_days.dropna())
    n = len(ages)
    for p, v in q.items():
        lo = sum(a < v for a in ages)
        hi = sum(a <= v for a in ages)
        # some rank of v among equal values lies within 1% of p * n
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_category_profiles(spark, tables_dir):
    usage = {r.category: r.n for r in jobs.category_usage_report(spark, tables_dir).collect()}
    index = {r.category: r.titles for r in jobs.category_titles_index(spark, tables_dir).collect()}
    assert all(len(v) <= usage[k] for k, v in index.items())
    profile = jobs.category_age_profile(spark, tables_dir).groupBy("category").agg(F.sum("n").alias("n"))
    assert all(r.n <= usage[r.category] for r in profile.collect())
    rep = jobs.repeated_page_titles(spark, tables_dir).collect()
    assert all(r.n_records >= 2 and 1 <= r.n_dumps <= r.n_records for r in rep)


def test_approx_top_categories_guarantee(spark, tables_dir):
    exact = {r.category: r.n for r in jobs.category_usage_report(spark, tables_dir).collect()}
    total = sum(exact.values())
    for phi in (0.001, 0.01):
        got = {r.category: r.n_est for r in jobs.approx_top_categories(spark, tables_dir, phi).collect()}
        for cat, n in exact.items():
            if n >= phi * total:
                assert cat in got
            if n < phi * total / 2:
                assert cat not in got
        assert all(abs(est - exact[c]) <= phi * total / 2 for c, est in got.items())


def test_crosslanguage_keys_use_simple_case_mapping(spark):
    # made-up values: dotted capital I and capital sigma at a word end
    df = spark.createDataFrame([(["İSTANBUL", "ΟΔΟΣ", "Fr:Orme"],)], "crosslanguages array<string>")
    got = {r.language for r in P.crosslanguage_counts(df).collect()}
    expected = {"".join(ch.lower() if len(ch.lower()) == 1 else ch for ch in v).replace("İ", "i")
                for v in ["İSTANBUL", "ΟΔΟΣ", "Fr:Orme"]}
    assert got == {"istanbul", "οδοσ", "fr:orme"} == expected


def test_quarantine_holds_every_reject_with_its_text(spark, small_dir, tmp_path):
    rejects = jobs.page_rejects(spark, small_dir, quarantine=str(tmp_path / "rejects"))
    chunks = spark.read.parquet(f"{small_dir}/dump_chunks.parquet").select("dump", "chunk_no", "text").collect()
    xml = {(p["dump"], p["start"]): p["xml"] for p in brute.pages_from_chunks(chunks)}
    kept = {(r.dump, r.start, r.reason, r.xml) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    expected = {(r.dump, r.start, r.reason, xml[r.dump, r.start]) for r in rejects.collect()}
    assert kept == expected and kept
