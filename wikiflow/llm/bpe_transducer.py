"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

A token sequence is what BPE makes of its bytes exactly if every two
neighbouring tokens are what BPE makes of those two alone. So the merges
compile into a machine that reads bytes and tracks every token that may still
be on its way: a place in the vocabulary's trie and the token before it. BPE
makes one sequence of any bytes, so at most one of these tokens ends at each
byte, and that one opens the next place. There are never more places than the
longest token has bytes. Which tokens may follow each other is worked out when
first asked and remembered.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from wikiflow.llm.text_batches import MARKS, PieceCache, kept, text_slices
from wikiflow.sources.tables import read_table

#: The split pattern published with the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Remembered pairs of tokens after which a machine starts over.
MOST_PAIRS = 300_000
#: Distinct pieces whose ids a worker process remembers.
MOST_PIECES = 300_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file's content."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class BpeTransducer:
    """Encodes byte strings by merge ranks, one byte at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.spelling = {rank: token for token, rank in ranks.items()}
        self._child: dict[int, int] = {}  # trie node * 256 + byte -> node
        self._token: dict[int, int] = {}  # trie node -> token that ends there
        nodes = 1
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                following = self._child.get(node << 8 | byte)
                if following is None:
                    following = self._child[node << 8 | byte] = nodes
                    nodes += 1
                node = following
            self._token[node] = rank
        self._edges: dict[tuple[int, int], list[tuple[bytes, int, int]]] = {}
        self._fits: dict[int, bool] = {}  # token before << 32 | token -> whether BPE keeps them apart

    def _last_two(self, token: int) -> tuple[int, ...]:
        """The two tokens that BPE joins last to make ``token``; none if it is one byte or never comes about."""
        data = self.spelling[token]
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                return ()
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(self.ranks[p] for p in parts) if len(parts) == 2 else ()

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """What lies at one end of ``token`` (0: left, 1: right) while it is made: spelling, and when it comes and goes.

        Time is the highest rank joined so far; the whole token never goes.
        """
        edge = self._edges.get((token, side))
        if edge is None:
            two = self._last_two(token)
            made = token if two else -1
            edge = []
            if two:
                made = max(made, *(self._edge(t, side)[0][1] for t in two))
                inner = self._edge(two[side], side)
                edge = [(inner[0][0], inner[0][1], made), *inner[1:]]
            edge = self._edges[token, side] = [(self.spelling[token], made, 1 << 40), *edge]
        return edge

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether BPE keeps the two tokens apart; before the first token stands -1."""
        fits = self._fits.get(before << 32 | token)
        if fits is None:
            fits = len(self.spelling[token]) == 1 or bool(self._last_two(token)) if before < 0 else (
                self._may_follow(-1, token) and not self._joined(before, token))
            self._fits[before << 32 | token] = fits
        return fits

    def _joined(self, before: int, token: int) -> bool:
        """Whether a join across the border of the two tokens comes before the joins inside them."""
        rank_of, others = self.ranks.get, self._edge(token, 0)
        for a, a_made, a_gone in self._edge(before, 1):
            for b, b_made, b_gone in others:
                if a_made < b_gone and b_made < a_gone and (rank := rank_of(a + b)) is not None:
                    joined = max(rank, a_made, b_made)
                    if joined < a_gone and joined <= b_gone:
                        return True
        return False

    def encode(self, data: bytes) -> list[int]:
        """Tokens of one split match."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        if len(self._fits) > MOST_PAIRS:
            self._fits.clear()
        child, tokens, fits = self._child.get, self._token.get, self._fits.get
        places, ended = [(0, -1)], [-1]  # ended: the token that ends at each byte, -1 where none does
        for byte in data:
            going, last = [], -1
            for node, before in places:
                node = child(node << 8 | byte)
                if node is None:
                    continue
                going.append((node, before))
                if last < 0 and (token := tokens(node)) is not None:
                    fit = fits(before << 32 | token)
                    if fit or fit is None and self._may_follow(before, token):
                        last = token
            if last >= 0:
                going.append((0, last))
            places = going
            ended.append(last)
        out, at = [], len(data)
        while ended[at] >= 0:
            out.append(ended[at])
            at -= len(self.spelling[ended[at]])
        return out[::-1]


class StreamDecoder:
    """Turns arriving token ids into text; a character cut between tokens waits for its last byte."""

    def __init__(self, spelling: dict[int, bytes]):
        self._spelling = spelling
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        return self._utf8.decode(b"".join(map(self._spelling.__getitem__, ids)), final)


def _encoder(ranks_file: bytes, pattern: str) -> tuple[PieceCache, dict[int, bytes]]:
    """The machine and what it has encoded so far, kept for all tasks of a worker process."""
    import regex

    machine, cut = BpeTransducer(read_ranks(ranks_file)), regex.compile(pattern)

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        return [np.array([t for match in cut.findall(p) for t in machine.encode(match.encode())], "<u4").tobytes()
                for p in pieces]

    return PieceCache(encode_pieces, MOST_PIECES, marks=MARKS if pattern == SPLIT_PATTERN else ""), machine.spelling


def encode_documents(docs: DataFrame, ranks_file: bytes, text: str = "text",
                     pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode the column ``text`` (null: empty) and decode the ids again.

    Returns the other columns of ``docs``, ``token_ids`` as little-endian
    unsigned 32-bit integers, and ``decoded``. Columns of these two names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)
    docs = docs.drop("token_ids", "decoded")
    others = [c for c in docs.columns if c != text]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with kept(_encoder, shared.value, pattern) as (cache, spelling):
            for rows in text_slices(batches, text):
                ids, first = cache.ids(rows[text])
                spans = list(zip(first[:-1].tolist(), first[1:].tolist()))
                decoded = [StreamDecoder(spelling).feed(ids[a:b].tolist(), final=True) for a, b in spans]
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in others), pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()),
                     pa.array(decoded, pa.string())], [*others, "token_ids", "decoded"])
                del rows  # a slice keeps its whole batch in memory

    fields = [docs.schema[c] for c in others]
    return docs.mapInArrow(encode, StructType([*fields, StructField("token_ids", BinaryType()), StructField("decoded", StringType())]))


def document_round_trips(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks_file = f.read()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, ranks_file).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
