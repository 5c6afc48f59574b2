"""Words, shingles and pre-tokens of whole Arrow batches, computed without a Python loop per word.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
Words are never materialised as strings: each gets a 64-bit hash taken from a
running polynomial over the text bytes, so a batch costs a few array passes.
"""

from __future__ import annotations

import ctypes
import gc
import string
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes hashed together; bounds the working arrays of a task to about 15 times this.
CHUNK_BYTES = 1 << 20
#: Distinct pieces whose ids a worker process remembers.
CACHE_PIECES = 1_200_000
#: Seconds without a task after which a worker process gives back what it has kept.
IDLE_SECONDS = 2
_BASE = 0x9E3779B97F4A7C15
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


class Words(NamedTuple):
    """The words of consecutive texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte positions, counted from the first byte of the first text
    ends: np.ndarray
    data: np.ndarray  # folded text bytes
    offsets: np.ndarray  # where each text begins in ``data``


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all ``texts`` (null: empty) and the offset of each."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts have about :data:`CHUNK_BYTES` together; one batch is let go before the next is read."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        lo = 0
        while lo < len(ends):
            hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + CHUNK_BYTES, side="right")))
            yield batch.slice(lo, hi - lo)
            lo = hi
        del batch


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + (1 << 17))
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if n > 4 * CHUNK_BYTES:
            return tables  # one very long text: do not keep its tables
        _powers[:] = tables
    return _powers


def words(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(lo, hi, words of texts[lo:hi])`` for consecutive runs of about :data:`CHUNK_BYTES`."""
    raw, at = text_bytes(texts)
    lo = 0
    while lo < len(at) - 1:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + CHUNK_BYTES, side="right")) - 1)
        yield lo, hi, _hash_words(raw[at[lo]:at[hi]], at[lo:hi + 1] - at[lo])
        lo = hi


def _hash_words(raw: np.ndarray, at: np.ndarray) -> Words:
    data = _FOLD[raw]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = data != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = at[1:-1]
    begins[cuts] = inside[cuts]  # a text's first byte begins a word even if the last text ended in one
    starts = np.flatnonzero(begins)
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = inside[:-1] & ~inside[1:]
    inner = cuts[cuts > 0]
    closes[inner] |= inside[inner - 1]
    ends = np.flatnonzero(closes)
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return Words(hashes, np.searchsorted(starts, at), starts, ends, data, at)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and the first of each text.

    A text with fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    counts = np.diff(w.first)
    stop = np.repeat(w.first[1:], counts)
    place = np.arange(len(w.hashes))
    value = np.zeros(len(w.hashes), np.uint64)
    for k in range(size):
        factor = np.uint64(pow(_BASE, k + 1, 1 << 64))
        shifted = np.zeros_like(value)
        shifted[:len(value) - k or None] = w.hashes[k:] if k < len(value) else 0
        value += np.where(place + k < stop, shifted * factor, np.uint64(0))
    keep = (place + size <= stop) | (place == np.repeat(w.first[:-1], counts))
    kept = np.concatenate([[0], np.cumsum(keep)])
    return mix(value[keep]), kept[w.first]


class Pretokens(NamedTuple):
    """Texts cut into pieces: ``codes[first[i]:first[i + 1]]`` number text ``i``'s pieces in ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    first: np.ndarray


#: 0x81 ends U+2581, which some vocabularies write for a space.
_BEFORE_CUT = (np.arange(256) > 32) & (np.arange(256) != 0x81)
#: Lead bytes C2, E1, E2 and E3 may begin white space beyond ASCII.
_AFTER_CUT = (np.arange(256) > 32) & ~np.isin(np.arange(256), (0x7F, 0xC2, 0xE1, 0xE2, 0xE3))
_LETTER = np.isin(np.arange(256), np.frombuffer(string.ascii_letters.encode(), np.uint8))
#: ASCII punctuation that never joins a letter before it; an apostrophe may begin a suffix such as 's.
MARKS = string.punctuation.replace("'", "")


def pretokens(texts: pa.Array, marks: str = "") -> Pretokens:
    """Cut each text (null: empty) before every single space between two visible characters.

    Runs of white space stay inside a piece, so a tokenizer that never joins a
    word to the space after it gives the same tokens piece by piece. With
    ``marks``, texts are also cut between an ASCII letter and any of these
    characters, for split patterns that never join the two.
    """
    raw, at = text_bytes(texts)
    cut = np.zeros(len(raw), bool)
    if len(raw) > 2:
        cut[1:-1] = (raw[1:-1] == 32) & _BEFORE_CUT[raw[:-2]] & _AFTER_CUT[raw[2:]]
        if marks:
            cut[1:-1] |= _LETTER[raw[:-2]] & np.isin(np.arange(256), np.frombuffer(marks.encode(), np.uint8))[raw[1:-1]]
    edge = at[(at > 0) & (at < len(raw))]
    cut[edge] = False  # a text's first and last byte lack a neighbour in the same text
    cut[edge - 1] = False
    where = np.flatnonzero(cut)
    first = np.searchsorted(where, at) + np.arange(len(at))
    begins = np.insert(where, np.searchsorted(where, at[:-1]), at[:-1])
    pieces = pa.LargeStringArray.from_buffers(
        len(begins), pa.py_buffer(np.append(begins, len(raw)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(raw)))
    coded = pieces.dictionary_encode()
    return Pretokens(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), first)


class PieceCache:
    """Encodes each distinct piece once and gathers the ids of whole texts.

    At most about ``most`` pieces are remembered, in two halves: when the newer
    one is full it replaces the older, so pieces that keep occurring stay.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = CACHE_PIECES, marks: str = ""):
        self.encode, self.most, self.marks = encode, most, marks
        self.known, self.older = {}, {}

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and where each text's ids begin (and the end)."""
        cut = pretokens(texts, self.marks)
        pieces = cut.distinct.to_pylist()
        if len(self.known) > self.most // 2:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, pieces))
        missing = [k for k, ids in enumerate(found) if ids is None]
        if missing:
            new = [pieces[k] for k in missing if pieces[k] not in self.older]
            self.known.update((pieces[k], self.older[pieces[k]]) for k in missing if pieces[k] in self.older)
            self.known.update(zip(new, self.encode(new)))
            for k in missing:
                found[k] = self.known[pieces[k]]
        table = pa.array(found, pa.large_binary())
        taken = table.take(pa.array(cut.codes))
        ids = np.frombuffer(taken.buffers()[2] or b"", "<u4")
        offsets = np.frombuffer(taken.buffers()[1], np.int64)[:len(taken) + 1]
        return ids, offsets[cut.first] // 4


_kept: dict[tuple, Any] = {}
_timers: list[threading.Timer] = []


@contextmanager
def kept(make: Callable, *key: Any) -> Iterator[Any]:
    """``make(*key)``, worked out once for the tasks that follow each other in a worker process.

    Workers outlive a stage, so an idle one forgets the value after
    :data:`IDLE_SECONDS`; only one value is kept at a time.
    """
    while _timers:
        _timers.pop().cancel()
    value = _kept.get((make, *key))
    if value is None:
        _forget()
        value = _kept[(make, *key)] = make(*key)
    try:
        yield value
    finally:
        _timers.append(threading.Timer(IDLE_SECONDS, _forget))
        _timers[-1].daemon = True
        _timers[-1].start()


def _forget() -> None:
    _kept.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc keeps freed memory and has it
    if trim:
        trim(0)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal ``key`` values is cut between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(column, column[-1]))
        if last == 0 and held and held[-1].column(key)[-1].as_py() == column[-1]:
            held.append(batch)
            continue
        if held or last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def runs(keys: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each run of equal ``keys``."""
    cuts = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
    return list(zip([0, *cuts], [*cuts, len(keys)])) if len(keys) else []
