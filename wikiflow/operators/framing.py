"""Cut dump files into tagged records (``<page>`` ... ``</page>``).

A dump file arrives as ordered pieces ``(dump, chunk_no, text)``; the file is
the pieces concatenated by ascending ``chunk_no``. A record is the text from a
literal start tag to the first end tag after it, both included, provided no
other start tag lies in between. An unclosed record, or a file cut off inside
its last record, gives no record, and the next start tag starts afresh.
``<page id="9">`` is not a start tag. Text outside records is ignored.

How it runs, without ever gathering a file in one task:

1. The first characters of a tag that a piece ends in are moved to the next
   piece, so that every tag lies whole in one. Nearly always there are none.
2. Per piece (narrow): positions of all start and end tags. A record whose
   start and end lie in the same piece is cut out right there.
3. Per piece (narrow): a one-row summary - length, first tag event, an open
   start tag at its end - written once. File offsets (running total of lengths)
   and "the next piece that holds a tag" come from blocked scans over these
   summaries, with as many blocking levels as the piece count requires (none up
   to 1024 pieces, one up to a million, ...), so no window holds more than 1024 rows.
4. A start tag left open at the end of a piece closes in the next piece that
   holds any tag, if that tag is an end tag. Only the boundary fragments of
   such records (tail, whole tag-less pieces, head) are shuffled and joined.

The text itself is read again for each of these steps and never kept, as it may
be larger than all executors together. Results do not depend on where a file is
cut into pieces, down to single characters. Piece numbers are expected to be
dense (0, 1, 2, ...), and a piece within a tag not to be empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikiflow.functions.text import regex_literal
from wikiflow.plans.scan import BLOCK, levels_for, ordered_scan
from wikiflow.plans.storage import written

PAGE_START = "<page>"
PAGE_END = "</page>"


def tag_parts(text: Column, tag: str) -> Column:
    """``text`` split at every occurrence of ``tag``."""
    return F.split(text, regex_literal(tag), -1)


def tag_positions(parts: Column, tag: str) -> Column:
    """0-based positions of the tags between ``parts`` (a text split at ``tag``)."""
    leading = F.slice(parts, 1, F.size(parts) - 1)
    init = F.struct(F.array().cast(T.ArrayType(T.LongType())).alias("pos"),
                    F.lit(0).cast("long").alias("cur"))

    def step(acc: Column, part: Column) -> Column:
        at = acc["cur"] + F.length(part)
        return F.struct(F.array_append(acc["pos"], at).alias("pos"),
                        (at + F.lit(len(tag))).alias("cur"))

    return F.aggregate(leading, init, step, lambda acc: acc["pos"])


#: Pieces up to this many whose beginnings are sent to every executor (about 50 bytes each).
MOST_BROADCAST = 200_000


def _unfinished(text: Column, tags: tuple[str, ...]) -> Column:
    """The end of ``text`` that may be the beginning of a tag, or an empty text."""
    beginnings = sorted({tag[:k] for tag in tags for k in range(1, len(tag))}, key=len, reverse=True)
    return F.coalesce(*(F.when(text.endswith(b), F.lit(b)) for b in beginnings), F.lit(""))


def _whole_tags(pieces: DataFrame, endings: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    """``pieces`` with every tag moved into the piece that it ends in.

    ``endings`` has the last characters, as ``ending``, of all pieces that end in
    the beginning of a tag or are shorter than one.
    """
    reach = max(map(len, tags)) - 1
    near = F.array_sort(F.collect_list(F.struct("back", "ending")))
    # what stands right before a piece, as far as the pieces before it follow each other without a gap
    before = F.aggregate(near, F.struct(F.lit(1).alias("back"), F.lit("").alias("text")), lambda s, e: F.when(
        e["back"] == s["back"], F.struct((s["back"] + 1).alias("back"), F.concat(e["ending"], s["text"]).alias("text"))).otherwise(s))["text"]
    befores = (endings.select("dump", "chunk_no", "ending", F.explode(F.sequence(F.lit(1), F.lit(reach))).alias("back"))
               .groupBy("dump", (F.col("chunk_no") + F.col("back")).alias("chunk_no")).agg(before.alias("before")))
    if endings.count() * reach <= MOST_BROADCAST:
        befores = F.broadcast(befores)
    before = F.coalesce("before", F.lit(""))
    moved_in, moved_on = _unfinished(before, tags), _unfinished(F.concat(before, "text"), tags)
    text = F.concat(moved_in, "text")
    return pieces.join(befores, ["dump", "chunk_no"], "left").select(
        "dump", "chunk_no", F.substring(text, F.lit(1), F.length(text) - F.length(moved_on)).alias("text"))


def _edges(pieces: DataFrame, start_tag: str, end_tag: str) -> DataFrame:
    """Add what the neighbours of a piece need: ``open_rel``, ``first_end``, ``first_is_end`` and ``has_tags``."""
    at = lambda tag: F.nullif(F.instr("text", tag), F.lit(0)) - 1
    after = F.substring_index("text", start_tag, -1)  # behind the last start tag
    return (pieces.withColumn("first_end", at(end_tag).cast("long")).withColumn("first_start", at(start_tag).cast("long"))
            .withColumn("open_rel", F.when(F.col("first_start").isNotNull() & (F.instr(after, end_tag) == 0),
                                           (F.length("text") - F.length(after) - len(start_tag)).cast("long")))
            .withColumn("first_is_end", F.col("first_end").isNotNull()
                        & (F.col("first_start").isNull() | (F.col("first_end") < F.col("first_start"))))
            .withColumn("has_tags", F.col("first_start").isNotNull() | F.col("first_end").isNotNull()))


def _local_records(pieces: DataFrame, start_tag: str, end_tag: str) -> DataFrame:
    """Records that start and end in the same piece."""
    split = pieces.select("dump", "chunk_no", "text", tag_parts(F.col("text"), start_tag).alias("_sp"),
                          tag_parts(F.col("text"), end_tag).alias("_ep"))
    tagged = split.select("dump", "chunk_no", "text", tag_positions(F.col("_sp"), start_tag).alias("starts"),
                          tag_positions(F.col("_ep"), end_tag).alias("ends"))
    # per start tag: the first end tag after it and the next start tag
    opens = F.transform("starts", lambda s, i: F.struct(
        s.alias("s"), F.get(F.filter("ends", lambda e: e > s), 0).alias("e"), F.get(F.col("starts"), i + 1).alias("nxt")))
    closed = F.col("o.e").isNotNull() & (F.col("o.nxt").isNull() | (F.col("o.e") < F.col("o.nxt")))
    return (tagged.select("dump", "chunk_no", "text", F.explode(opens).alias("o")).where(closed)
            .select("dump", "chunk_no", F.col("o.s").alias("rel"),
                    F.substring("text", F.col("o.s") + 1, F.col("o.e") + len(end_tag) - F.col("o.s")).alias("xml")))


def frame_relative(chunks: DataFrame, start_tag: str = PAGE_START, end_tag: str = PAGE_END,
                   block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Records keyed by the piece and position they start at, plus piece offsets.

    Returns ``(records, offsets)``: ``records(dump, chunk_no, rel, xml)`` where
    the record starts at character ``rel`` of piece ``chunk_no``, and
    ``offsets(dump, chunk_no, offset)``, the piece's first character in the
    file. Callers can shrink records (parse them) before joining offsets, so
    the large text is never shuffled for that join.
    """
    tags = start_tag, end_tag
    longest = max(map(len, tags)) - 1
    pieces = chunks.select("dump", F.col("chunk_no").cast("long").alias("chunk_no"), F.coalesce("text", F.lit("")).alias("text"))

    def summary_of(pieces: DataFrame) -> DataFrame:
        event = F.struct(F.col("chunk_no").alias("c"), F.col("first_is_end").alias("is_end"), F.col("first_end").alias("e"))
        ending = F.when((F.length("text") < longest) | (_unfinished(F.col("text"), tags) != ""), F.right("text", F.lit(longest)))
        return written(_edges(pieces, start_tag, end_tag).select(
            "dump", "chunk_no", F.length("text").cast("long").alias("n_chars"), "open_rel",
            F.when(F.col("has_tags"), event).alias("tag_event"), ending.alias("ending")), "pieces")

    summary = summary_of(pieces)
    endings = summary.where(F.col("ending").isNotNull())
    if endings.where(_unfinished(F.col("ending"), tags) != "").head(1):
        pieces = _whole_tags(pieces, endings, tags)
        summary = summary_of(pieces)
    # the count bounds the largest dump, which sets how many blocking levels the scans need
    summary = written(ordered_scan(summary.drop("ending"), ["dump"], "chunk_no",
                                   totals={"n_chars": "offset"}, nexts={"tag_event": "next_event"},
                                   block=block, levels=levels_for(summary.count(), block)), "piece-offsets")

    # fragments a record crossing pieces may need: tail of its first piece,
    # tag-less middle pieces, head of its last piece
    part = lambda kind, needed, text: F.struct(F.lit(kind).alias("kind"), F.when(needed, text).alias("piece"))
    fragments = _edges(pieces, start_tag, end_tag).select("dump", "chunk_no", F.explode(F.filter(F.array(
        part("tail", F.col("open_rel").isNotNull(), F.substring("text", F.col("open_rel") + 1, F.length("text"))),
        part("whole", ~F.col("has_tags"), F.col("text")),
        part("head", F.col("first_is_end"), F.substring("text", F.lit(1), F.col("first_end") + len(end_tag))),
    ), lambda f: f["piece"].isNotNull())).alias("f")).select("dump", "chunk_no", "f.kind", "f.piece")

    spans = (summary
             .where(F.col("open_rel").isNotNull() & F.col("next_event.is_end"))
             .select("dump", F.col("chunk_no").alias("first_chunk"), F.col("open_rel").alias("rel"),
                     F.col("next_event.c").alias("last_chunk")))
    needed = spans.select(
        "dump", "first_chunk", "rel", "last_chunk",
        F.explode(F.sequence("first_chunk", "last_chunk")).alias("chunk_no"),
    ).withColumn("kind", F.when(F.col("chunk_no") == F.col("first_chunk"), "tail")
                 .when(F.col("chunk_no") == F.col("last_chunk"), "head")
                 .otherwise("whole"))
    crossing = (needed.join(fragments, ["dump", "chunk_no", "kind"])
                .groupBy("dump", "first_chunk", "rel")
                .agg(F.array_sort(F.collect_list(F.struct("chunk_no", "piece"))).alias("parts"))
                .select("dump", F.col("first_chunk").alias("chunk_no"), "rel",
                        F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("xml")))

    records = _local_records(pieces, start_tag, end_tag).unionByName(crossing)
    offsets = summary.select("dump", "chunk_no", "offset")
    return records, offsets


def attach_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Replace ``(chunk_no, rel)`` by the record's file offset ``start``."""
    return (records.join(offsets, ["dump", "chunk_no"])
            .withColumn("start", F.col("offset") + F.col("rel"))
            .drop("chunk_no", "rel", "offset"))


def frame_records(chunks: DataFrame, start_tag: str = PAGE_START, end_tag: str = PAGE_END,
                  block: int = BLOCK) -> DataFrame:
    """``(dump, start, xml)``: one row per record, ``start`` its 0-based file offset."""
    records, offsets = frame_relative(chunks, start_tag, end_tag, block)
    return attach_offsets(records, offsets).select("dump", "start", "xml")
