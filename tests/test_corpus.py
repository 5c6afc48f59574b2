import pytest
from wikiflow.operators.sketches import heavy_hitters

# corpus lines made up for the test: (line, tokens, window, pair counts)
CASES = [
    ("a b a", ["a", "b", "a"], 2, {("a", "a"): 2, ("a", "b"): 2, ("b", "a"): 2}),
    ("a b a", ["a", "b", "a"], 0, {}),
    ("a, b c", ["a", "", "b", "c"], 1, {("b", "c"): 1, ("c", "b"): 1}),
    ("a, b c", ["a", "", "b", "c"], 2, {("a", "b"): 1, ("b", "a"): 1, ("b", "c"): 1, ("c", "b"): 1}),
    ("x {{cite}} y", ["x", "", "", "y"], 2, {}),
    ("US$5 fee", ["U", "5", "fee"], 1, {("U", "5"): 1, ("5", "U"): 1, ("5", "fee"): 1, ("fee", "5"): 1}),
    ("End. end", ["End.", "end"], 1, {("End.", "end"): 1, ("end", "End."): 1}),
    ('go."now', ["go", "now"], 1, {("go", "now"): 1, ("now", "go"): 1}),
]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, 0, x) for i, x in enumerate(lines)],
                                 "doc_id long, line_no long, line string")


def test_heavy_hitters_of_nothing(spark):
    nothing = spark.createDataFrame([], "a string, b string")
    assert heavy_hitters(nothing, ["a"], 0.01).collect() == heavy_hitters(nothing, ["a", "b"], 0.01).collect() == []
