"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words and word beginnings that
mark toxic ones. A trie of its terms is intersected with the automaton of all
strings within one edit of a term; the product is determinised as text
reaches it, so a word costs one table step per character. Hits inside a
quotation weigh less than abuse in the writer's own voice. What the kinds of
hits say about a document is read off the labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikiflow.llm.text_batches import kept, pretokens
from wikiflow.session import scratch_path
from wikiflow.sources.tables import read_table

#: Labelled documents that the lexicon and the score levels are learned from, at most.
TRAINING_DOCS = 20_000
#: Share of the toxic documents that a term must occur in, so that copies of one document teach nothing.
SUPPORT = 0.02
#: A term is this many times likelier in toxic than in other documents.
ODDS = 20
#: Pieces on either side of a hit in which quotation marks enclose it.
WINDOW = 12
#: Evidence in a document, weakest first, and the toxic share assumed of each before any document is seen.
LEVELS = {"none": 0.05, "quoted": 0.3, "misspelled": 0.6, "named": 0.8, "named often": 0.9}
#: Rows judged together, and distinct pieces that a worker process remembers: they bound its memory to about 150 MB.
SLICE, MOST_PIECES = 500, 300_000
END = "\n"  # marks a term that is a whole word
_QUOTES = re.compile("[\"“”„«»]")


def learn_terms(docs: DataFrame) -> list[str]:
    """Words and word beginnings that mark toxic documents, from ``text`` and the 0/1 column ``toxic``.

    Whole words end in a line feed. A beginning is kept only where no longer
    term covers nearly the same documents and no shorter one covers them too.
    Whole words stay beside a beginning that covers them: only they are also
    recognised when misspelled.
    """
    n = {bool(r.toxic): r["count"] for r in docs.groupBy("toxic").count().collect()}
    toxic, clean = n.get(True, 0), n.get(False, 0)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]{3,40})"), 1))
    beginnings = lambda w: F.transform(F.sequence(F.lit(4), F.greatest(F.lit(4), F.least(F.length(w), F.lit(10)))), lambda k: F.substring(w, F.lit(1), k))
    terms = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array_append(beginnings(w), F.concat(w, F.lit(END))))))
    counts = (docs.select("toxic", F.explode(terms).alias("term")).groupBy("term")
              .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
              .where((F.col("t") >= max(5, SUPPORT * toxic))
                     & ((F.col("t") + 0.5) / (toxic + 1) >= ODDS * (F.col("c") + 0.5) / (clean + 1))))
    found = {r.term: r.t for r in counts.collect()}
    longer: dict[str, int] = {}  # the most documents of a longer term
    for term, n in found.items():
        for k in range(4, len(term)):
            longer[term[:k]] = max(n, longer.get(term[:k], 0))
    specific = {t for t in found if t.endswith(END) or longer.get(t, 0) < 0.95 * found[t]}
    return sorted(t for t in specific if t.endswith(END) or not any(t[:k] in specific for k in range(3, len(t))))


class FuzzyLexicon:
    """Recognises terms, and whole words of five letters or more within one edit of a term."""

    def __init__(self, terms: list[str]):
        self._next: list[dict[str, int]] = [{}]
        self._fuzzy = {0}  # trie nodes on the way to a term that may be misspelled
        self._ends: set[tuple[int, int]] = set()  # last node of a term, and edits with which it counts
        for term in terms:
            node = 0
            for letter in term:
                node = self._next[node].setdefault(letter, len(self._next))
                if node == len(self._next):
                    self._next.append({})
                if term.endswith(END) and len(term) > 5:
                    self._fuzzy.add(node)
            self._ends |= {(node, 0), (node, 1)} if term.endswith(END) else {(node, 0)}
        self._start = self._closed({(0, 0)})
        self._moves: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, places: set[tuple[int, int]]) -> frozenset:
        """With the places reached by leaving out a letter of a term."""
        left_out = {(following, 1) for node, edits in places if edits == 0
                    for letter, following in self._next[node].items() if letter != END and following in self._fuzzy}
        return frozenset(places | left_out)

    def _move(self, state: frozenset, letter: str) -> frozenset:
        places = set()
        for node, edits in state:
            following = self._next[node]
            if letter in following and (edits == 0 or following[letter] in self._fuzzy):
                places.add((following[letter], edits))
            if edits == 0 and letter != END:
                places |= {(f, 1) for x, f in following.items() if x != END and f in self._fuzzy}
                if node in self._fuzzy:
                    places.add((node, 1))  # an added letter
        return self._closed(places)

    def distance(self, word: str) -> int | None:
        """Edits to the nearest term (0 or 1), or None."""
        state, best = self._start, None
        for letter in word + END:
            key = state, letter
            state = self._moves.get(key)
            if state is None:
                state = self._moves[key] = self._move(*key)
            for place in state & self._ends:
                if best is None or place[1] < best:
                    best = place[1]
            if not state or best == 0:
                break
        return best


def _lexicon(terms: tuple[str, ...]) -> tuple[FuzzyLexicon, dict[str, int]]:
    """The automaton and the pieces it has judged, kept for all tasks of a worker process."""
    return FuzzyLexicon(list(terms)), {}


def evidence(docs: DataFrame, terms: list[str]) -> DataFrame:
    """The other columns of ``docs`` and ``level``: the number in :data:`LEVELS` of what ``text`` shows (null: none)."""
    terms_key = tuple(terms)
    docs = docs.drop("level")
    others = [c for c in docs.columns if c != "text"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = re.compile(r"[^\W_]+")
        with kept(_lexicon, terms_key) as (lexicon, known):
            for rows in (batch.slice(lo, SLICE) for batch in batches for lo in range(0, batch.num_rows, SLICE)):
                cut = pretokens(rows["text"])
                pieces = cut.distinct.to_pylist()
                if len(known) > MOST_PIECES:
                    known.clear()
                for p in pieces:
                    if p not in known:  # bits: a term, a misspelled term, a quotation mark
                        near = {lexicon.distance(w) for w in letters.findall(p.lower())}
                        known[p] = (0 in near) | (1 in near) << 1 | bool(_QUOTES.search(p)) << 2
                kinds = np.fromiter((known[p] for p in pieces), np.int8, len(pieces))[cut.codes]
                marks = np.concatenate([[0], np.cumsum(kinds >> 2)])
                hits = np.flatnonzero(kinds & 3)
                text = np.searchsorted(cut.first, hits, side="right") - 1
                low, high = np.maximum(hits - WINDOW, cut.first[text]), np.minimum(hits + WINDOW + 1, cut.first[text + 1])
                opened, closed = marks[hits + 1] > marks[low], marks[high] > marks[hits]
                quoted = opened & closed & (marks[high] - marks[low] > 1)
                level = np.zeros(rows.num_rows, np.int32)
                np.maximum.at(level, text, np.where(quoted, 1, np.where(kinds[hits] & 1, 3, 2)))
                often = np.bincount(text[~quoted & (kinds[hits] & 1 > 0)], minlength=rows.num_rows) > 1
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in others), pa.array(np.where(often, 4, level))], [*others, "level"])

    schema = docs.select(*others, F.lit(0).alias("level")).schema
    return docs.mapInArrow(judge, schema)


def learn_levels(judged: DataFrame) -> list[float]:
    """The toxic share at each level of evidence, never falling from one level to the next."""
    seen = {r.level: (r.t, r.n) for r in judged.groupBy("level").agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).collect()}
    shares = [(seen.get(k, (0, 0))[0] + 10 * assumed) / (seen.get(k, (0, 0))[1] + 10) for k, assumed in enumerate(LEVELS.values())]
    return np.maximum.accumulate(shares).tolist()


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``, in place of its ``text``.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1) and is bounded by its
    maker; without labelled rows every score is the share assumed of a
    document that shows nothing. Null and empty texts show nothing. All rows
    stay, repeated ones too.
    """
    stored = scratch_path(docs.sparkSession, "labelled-texts")
    labelled.write.parquet(stored)
    labelled = docs.sparkSession.read.parquet(stored)
    terms = learn_terms(labelled)
    shares = learn_levels(evidence(labelled.select("text", "toxic"), terms))
    return evidence(docs.drop("score"), terms).withColumn(
        "score", F.element_at(F.array(*map(F.lit, shares)), F.col("level") + 1)).drop("level")


def training_documents(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``most`` labelled documents outside the held-out fifth.

    Equal texts make one row, toxic if any of them is labelled so.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of them, by checksum of the id, never serves for learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labelled = training_documents(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, labelled).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``least``, by what the labelled ones among them teach."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return score_toxicity(rows, training_documents(docs, labels)).where(F.col("score") < least).select("row.*")
