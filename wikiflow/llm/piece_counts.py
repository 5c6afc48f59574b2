"""Token counts of documents from the counts of their distinct pre-tokens.

A sentencepiece vocabulary whose pieces hold the space mark only in front
never joins a word to the space after it. A text's token count is then the
sum over its pre-tokens, and a pre-token needs to be segmented only once
however often it occurs. Every task joins the counts of its distinct
pre-tokens to the pre-token occurrences of each document and sums them, so no
ids are built and nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.llm.text_batches import CACHE_PIECES, pretokens, text_bytes
from wikiflow.sources.tables import read_table

SPACE_MARK = "▁"


@lru_cache(maxsize=1)
def _segmenter(model: bytes):
    """The library's model and the counts found so far, kept for all tasks of a worker process."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model), {}


def count_pieces(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the column ``text`` (null: empty) of ``docs``.

    ``model`` is the content of a sentencepiece model file. Existing columns
    of these two names are replaced; all rows and other columns stay.
    """
    loaded, _ = _segmenter(model)
    if any(SPACE_MARK in loaded.id_to_piece(i).lstrip(SPACE_MARK) for i in range(loaded.get_piece_size())):
        raise ValueError("the vocabulary joins words across spaces, so pre-tokens cannot be counted apart")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("n_bytes", "n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, known = _segmenter(shared.value)
        for batch in batches:
            texts = batch[text]
            cut = pretokens(texts)
            pieces = cut.distinct.to_pylist()
            if len(known) > CACHE_PIECES:
                known.clear()
            new = [p for p in pieces if p not in known]
            # the library puts a space mark before every text it is given
            known.update(zip(new, map(len, segment.encode([p[p[:1] == " ":] for p in new], num_threads=1))))
            each = np.fromiter((known[p] for p in pieces), np.int64, len(pieces))[cut.codes]
            raw, at = text_bytes(texts)
            for i in np.flatnonzero((np.diff(at) > 0) & (np.append(raw, 0)[at[:-1]] == 32)):
                each[cut.first[i]] = len(segment.encode(pieces[cut.codes[cut.first[i]]]))  # its space is the text's own
            totals = np.concatenate([[0], np.cumsum(each)])[cut.first]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.diff(at)), pa.array(np.diff(totals))],
                [*batch.schema.names, "n_bytes", "n_tokens"])

    schema = docs.select("*", F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema
    return docs.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it holds more than ``limit`` tokens."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_pieces(docs, model).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
