"""Token-id files that can be searched: one compressed wavelet matrix per shard.

A wavelet matrix stores a sequence of token ids as one bit-plane per id bit,
most significant first; each plane is the stable partition of the one before
by its bit. With a count of ones at every 512th position (rank), any token can
be read, counted up to a position or located without unpacking the sequence.

File layout, little-endian: the magic ``WVM1``; unsigned 32-bit header length;
a JSON header (number of tokens, planes and documents); then one zstd frame
holding the document ids (int64), the first token position of each document
and the end (int64), the zeros of each plane (int64), and the packed planes.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as stores
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikiflow.llm.text_batches import MARKS, PieceCache
from wikiflow.session import scratch_path
from wikiflow.sources.tables import read_table

MAGIC = b"WVM1"
RANK_STEP = 512
#: Tokens after which a task closes its file and begins the next one.
SHARD_TOKENS = 1 << 22


def _id_type(planes: int) -> type:
    """The smallest array type for ids of so many bits; less memory to move in each partition."""
    return np.uint16 if planes <= 16 else np.uint32


class WaveletMatrix:
    """Access, count and search a sequence of ids below ``2 ** planes``."""

    def __init__(self, length: int, zeros: np.ndarray, planes: np.ndarray):
        self.length, self.zeros, self.planes = length, zeros, planes
        self._ranks: np.ndarray | None = None

    @classmethod
    def build(cls, ids: np.ndarray, planes: int) -> WaveletMatrix:
        packed, zeros = [], []
        ids = ids.astype(_id_type(planes))
        for shift in range(planes - 1, -1, -1):
            ones = ids & (1 << shift) != 0
            packed.append(np.packbits(ones, bitorder="little"))
            zeros.append(len(ids) - int(np.count_nonzero(ones)))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), np.array(zeros, np.int64), np.array(packed, np.uint8).reshape(planes, -1))

    def sequence(self) -> np.ndarray:
        """All ids in order, by undoing the partitions from the last plane up."""
        ids = np.zeros(self.length, _id_type(len(self.planes)))
        for k in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[k], count=self.length, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:self.zeros[k]]
            above[ones] = ids[self.zeros[k]:] | ids.dtype.type(1 << (len(self.planes) - 1 - k))
            ids = above
        return ids.astype(np.uint32, copy=False)

    def _rank(self, plane: int, position: int) -> int:
        """Ones of ``plane`` before ``position``."""
        if self._ranks is None:
            wide = np.zeros((len(self.planes), -(-self.planes.shape[1] // (RANK_STEP // 8)) * (RANK_STEP // 8)), np.uint8)
            wide[:, :self.planes.shape[1]] = self.planes
            steps = np.bitwise_count(wide).reshape(len(wide), -1, RANK_STEP // 8).sum(axis=2, dtype=np.int64)
            self._ranks = np.concatenate([np.zeros((len(wide), 1), np.int64), np.cumsum(steps, axis=1)], axis=1)
        block, rest = divmod(position, RANK_STEP)
        row = self.planes[plane, block * RANK_STEP // 8:(position + 7) // 8]
        return int(self._ranks[plane, block]) + int(np.unpackbits(row, bitorder="little")[:rest].sum())

    def access(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for k in range(len(self.planes)):
            one = self.planes[k, position // 8] >> (position % 8) & 1
            ones = self._rank(k, position)
            position = int(self.zeros[k]) + ones if one else position - ones
            value = value << 1 | int(one)
        return value

    def _range(self, token: int, low: int, high: int) -> tuple[int, int]:
        for k in range(len(self.planes)):
            a, b = self._rank(k, low), self._rank(k, high)
            if token >> (len(self.planes) - 1 - k) & 1:
                low, high = int(self.zeros[k]) + a, int(self.zeros[k]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, low: int = 0, high: int | None = None) -> int:
        """Occurrences of ``token`` in positions ``low`` to ``high`` (exclusive)."""
        if token >> len(self.planes):
            return 0
        a, b = self._range(token, low, self.length if high is None else high)
        return b - a

    def select(self, token: int, nth: int) -> int:
        """Position of occurrence ``nth`` (from 0) of ``token``, or -1."""
        if token >> len(self.planes) or nth < 0:
            return -1
        low, high = self._range(token, 0, self.length)
        position = low + nth
        if position >= high:
            return -1
        for k in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - k) & 1
            want = position - int(self.zeros[k]) if one else position
            a, b = 0, self.length  # the smallest prefix holding want + 1 bits of this kind
            while a < b:
                middle = (a + b) // 2
                ones = self._rank(k, middle + 1)
                if (ones if one else middle + 1 - ones) > want:
                    b = middle
                else:
                    a = middle + 1
            position = a
        return position


def pack(doc_ids: np.ndarray, first: np.ndarray, ids: np.ndarray, planes: int) -> bytes:
    """One shard file: documents, where each begins, and the wavelet matrix of all their ids."""
    matrix = WaveletMatrix.build(ids, planes)
    header = json.dumps({"tokens": len(ids), "planes": planes, "documents": len(doc_ids)}).encode()
    body = b"".join(np.ascontiguousarray(x).tobytes() for x in (
        doc_ids.astype("<i8"), first.astype("<i8"), matrix.zeros.astype("<i8"), matrix.planes))
    packed = pa.compress(body, codec="zstd", asbytes=True)
    return MAGIC + np.array([len(header), len(body)], "<u4").tobytes() + header + packed


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, their first positions (and the end), and the wavelet matrix of a shard file."""
    if data[:4] != MAGIC:
        raise ValueError("not a token shard file")
    size, body_size = np.frombuffer(data, "<u4", 2, 4)
    header = json.loads(data[12:12 + size])
    body = pa.decompress(data[12 + int(size):], decompressed_size=int(body_size), codec="zstd", asbytes=True)
    n, planes = header["documents"], header["planes"]
    numbers = np.frombuffer(body, "<i8", 2 * n + 1 + planes)
    bits = np.frombuffer(body, np.uint8, offset=numbers.nbytes).reshape(planes, -1)
    return numbers[:n], numbers[n:2 * n + 1], WaveletMatrix(header["tokens"], numbers[2 * n + 1:], bits)


#: Pieces joined to one text when a byte-level vocabulary encodes them.
JOINED_PIECES = 1000


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceCache:
    """Encoded pieces, kept for all tasks of a worker process."""
    config = json.loads(tokenizer_json)
    special = {c for t in config.get("added_tokens", []) for c in t["content"]}
    marks = "".join(c for c in MARKS if c not in special) if _splits_words(config) else ""
    return PieceCache(piece_encoder(tokenizer_json), marks=marks)


def _splits_words(config: dict) -> bool:
    """Whether a tokenizer works on bytes and splits each word, with the space before it, from its neighbours."""
    pre = config.get("pre_tokenizer") or {}
    return (config.get("normalizer") is None and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
            and not pre.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in config.get("added_tokens", [])))


def piece_encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """A function from text pieces to their ids as little-endian uint32 bytes, by the tokenizers library.

    Where words are split from their neighbours, pieces of a space and one word
    are encoded many at a time: only the first token of each begins with a space.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    together = _splits_words(json.loads(tokenizer_json))
    vocabulary = tokenizer.get_vocab()
    spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    spaced[[i for token, i in vocabulary.items() if token[:1] == "\u0120"]] = True  # how these files write a space

    def ids(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(pieces: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        words, other = [], []
        for k, piece in enumerate(pieces):
            (words if together and piece[:1] == " " and piece[1:].split() == [piece[1:]] else other).append(k)
        for lo in range(0, len(words), JOINED_PIECES):
            group = words[lo:lo + JOINED_PIECES]
            found, = ids(["".join([pieces[k] for k in group])])
            cuts = (4 * np.append(np.flatnonzero(spaced[found]), len(found))).tolist()
            data = found.tobytes()
            for k, a, b in zip(group, cuts[:-1], cuts[1:], strict=True):
                out[k] = data[a:b]
        for k, found in zip(other, ids([pieces[k] for k in other])):
            out[k] = found.tobytes()
        return out

    return encode


_NO_ID = np.iinfo(np.int64).min


def write_token_shards(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                       shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode ``text`` of ``docs``, append ``end_id`` to each, and write shard files in ascending ``doc_id``.

    A null text is empty; rows without a ``doc_id`` come first; rows with equal
    ids all keep their own entry. Special strings inside a text are handled as
    the tokenizer's file says. Each file is written under a name of its own
    and renamed when complete, so a repeated task replaces it whole. ``folder``
    must be visible to all executors. Returns ``file``, ``documents`` and
    ``tokens`` for each file, in name order of the corpus.
    """
    spark = docs.sparkSession
    vocabulary = json.loads(tokenizer_json)
    ids = [*vocabulary["model"]["vocab"].values(), *(t["id"] for t in vocabulary.get("added_tokens", []))]
    planes = max(end_id, *ids).bit_length()
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = stores.FileSystem.from_uri(folder)
        cache = _encoder(shared.value)
        part = TaskContext.get().partitionId()
        for number, (doc_ids, first, ids) in enumerate(_shards(batches, cache, end_id, shard_tokens)):
            name = f"shard-{part:06d}-{number:06d}.wvm"
            partial = f"{base}/{name}.{uuid.uuid4().hex}.part"
            store.create_dir(base)
            with store.open_output_stream(partial) as out:
                out.write(pack(doc_ids, first, ids, planes))
            store.move(partial, f"{base}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "documents": [len(doc_ids)], "tokens": [len(ids)]})

    ordered = (docs.select("doc_id", "text").repartitionByRange(F.col("doc_id"))
               .sortWithinPartitions("doc_id"))
    report = f"{folder}/_files"
    ordered.mapInArrow(write, "file string, documents long, tokens long").write.parquet(report)
    return spark.read.parquet(report)


def _shards(batches: Iterator[pa.RecordBatch], cache: PieceCache, end_id: int,
            most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents, first positions and ids of each shard: whole documents, closed at ``most`` tokens."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    tokens = 0
    for batch in batches:
        for lo in range(0, batch.num_rows, 2000):
            rows = batch.slice(lo, 2000)
            ids, first = cache.ids(rows["text"])
            doc_ids = rows["doc_id"].cast(pa.int64()).fill_null(_NO_ID).to_numpy()
            held.append((doc_ids, np.diff(first) + 1, np.insert(ids, first[1:], end_id)))
            tokens += len(held[-1][2])
            if tokens >= most:
                yield _joined(held)
                held, tokens = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_ids, sizes, ids = (np.concatenate(x) for x in zip(*held))
    return doc_ids, np.concatenate([[0], np.cumsum(sizes)]), ids


def read_token_shards(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """One row per document read back from the shard files that ``files`` lists.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    # one row per file of some four million tokens: a small table even for a huge corpus
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    data = (spark.read.format("binaryFile").option("pathGlobFilter", "*.wvm").load(folder)
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file"], batch["content"]):
                doc_ids, first, matrix = unpack(content.as_buffer().to_pybytes())
                ids = matrix.sequence().astype("<u4", copy=False)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array([name.as_py()] * len(sums)),
                     pa.array(first[:-1]), pa.array(np.diff(first)), pa.array(sums, pa.int64())],
                    ["doc_id", "file", "local", "n_tokens", "ids_crc32"])

    rows = data.mapInArrow(read, "doc_id long, file string, local long, n_tokens long, ids_crc32 long")
    return rows.join(offsets, "file").select(
        "doc_id", (F.col("offset") + F.col("local")).alias("start"), "n_tokens", "ids_crc32", "file")


def indexed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None,
                      end_id: int = 2) -> DataFrame:
    """Write all ``documents`` as searchable token shards and report what the files hold."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = scratch_path(spark, "token-index")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    files = write_token_shards(read_table(spark, tables_dir, "documents"), folder, tokenizer_json, end_id)
    return read_token_shards(spark, folder, files)
