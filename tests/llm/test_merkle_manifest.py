import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wikiflow.llm.merkle_manifest import fold, record_digest, siblings_digest, with_proofs


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest(fields):
    return h(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    """Top of a tree over ``nodes``, and for each node the siblings on its way up."""
    proofs, groups = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for lo in range(0, len(nodes), 3):
            for at in range(lo, min(lo + 3, len(nodes))):
                for leaf in groups[at]:
                    proofs[leaf] += [n for k, n in enumerate(nodes[lo:lo + 3], lo) if k != at]
        groups = [sum(groups[lo:lo + 3], []) for lo in range(0, len(nodes), 3)]
        nodes = [h(*nodes[lo:lo + 3]) for lo in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    by_source = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, digest(r))) for s in sources]
    built = [tree([digest(r) for r in group]) for group in by_source]
    root, upper = tree([top for top, _ in built])
    return sorted((digest(r), top, root, h(*proof, *above))
                  for group, (top, proofs), above in zip(by_source, built, upper) for r, proof in zip(group, proofs))


SCHEMA = "doc_id long, source string, text string, root int"


@pytest.mark.parametrize("sizes", [[1], [2], [3, 1], [4, 28, 1, 9], [1, 1, 1, 1, 1]])
def test_equals_a_tree_built_in_plain_python(spark, sizes):
    rows = [(k * 7 % 1000, name, f"text\n{k} é") for name, n in zip(["b", None, "é", "", "aa"], sizes) for k in range(n)]
    rows += [(None, "b", None), (None, "b", None), (5, "b", ""), (5, "b", "x")]  # repeated and null ids, repeated rows
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).withColumn("leaf", record_digest("doc_id", "source", "text"))
    proven = with_proofs(leaves, "source", "doc_id")
    assert proven.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "path"]
    found = proven.select("leaf", "subroot", "root", siblings_digest().alias("proof"), fold("leaf").alias("again")).collect()
    assert sorted(tuple(r)[:4] for r in found) == expected(rows)
    assert all(r.again == r.root for r in found)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = [(k, "s", f"a{k}\n") for k in range(10)]
    leaves = (spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", record_digest("doc_id", "text")))
    proven = with_proofs(leaves, "source", "doc_id").withColumn("text", F.replace("text", F.lit("\n")))
    assert proven.where(fold(record_digest("doc_id", "text")) == proven.root).count() == 0


def test_an_empty_table_has_no_proofs(spark):
    leaves = spark.createDataFrame([], SCHEMA).withColumn("leaf", record_digest("doc_id"))
    assert with_proofs(leaves, "source", "doc_id").count() == 0
