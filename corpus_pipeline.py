"""From raw documents to token ids: five stages, each of which works on what the one before kept.

``run(spark, tables_dir)`` writes each stage's result to the shared scratch
folder as Parquet and reads it back for the next, so a lost executor costs
one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.llm.benchmark_leaks import without_leaks
from wikiflow.llm.bpe_transducer import encode_documents
from wikiflow.llm.near_duplicates import without_near_duplicates
from wikiflow.llm.repeated_passages import repeated_passages, without_repeats
from wikiflow.llm.toxicity import without_toxic
from wikiflow.session import scratch_path
from wikiflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each long passage left in the first document that has it."""
    return without_repeats(docs, repeated_passages(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encoded = encode_documents(docs, f.read())
    return encoded.drop("decoded").withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
