"""Infobox export lines: ``Title,{{Infobox name|k = v|...}}``.

A line is ``no_template`` when its infobox call names no template, otherwise
``template`` (also when the line holds no infobox at all). The template name
of a line is the first ``{{Infobox`` call after a comma whose name is a run of
ASCII word characters and whitespace. Matching is case-sensitive with ASCII
classes (Java's default ``\\w`` and ``\\s``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiflow.functions.text import strip_control
from wikiflow.operators.wikitext import link_targets

#: A nameless infobox: ``{{Infobox`` followed directly by ``|``, or by the
#: letter ``l``, one whitespace character and one character that is neither a
#: word character nor ``+`` (``{{Infoboxl |``).
NAMELESS_INFOBOX = r"\{\{Infobox(\||l\s[^\w+])"

#: Title, then a comma, an optional double quote, ``{{Infobox``, one
#: whitespace character or ``+``, and the template name: a run of word
#: characters and whitespace. The lazy title stops at the first comma where
#: the rest matches; ``(?s)`` lets the title hold any character.
NAMED_INFOBOX = r'(?s)^(.*?),"?\{\{Infobox[\s+]([\w\s]+)'

KINDS = ("no_template", "template")
TOTAL_LABEL = "Total pages with Infobox"


def infobox_kind():
    return F.when(F.col("line").rlike(NAMELESS_INFOBOX), F.lit("no_template")).otherwise(F.lit("template"))


def classify_infoboxes(lines: DataFrame) -> DataFrame:
    """``(line, kind)`` for every line, repeated lines repeated."""
    return lines.select("line", infobox_kind().alias("kind"))


def _named():
    return F.col("line").rlike(NAMED_INFOBOX)


def extract_templates(lines: DataFrame) -> DataFrame:
    """``(title, template)`` of the first named infobox of each line; other lines drop out."""
    return lines.where(_named()).select(
        strip_control(F.regexp_extract("line", NAMED_INFOBOX, 1)).alias("title"),
        strip_control(F.regexp_extract("line", NAMED_INFOBOX, 2)).alias("template"))


#: The infobox call of :data:`NAMED_INFOBOX`, from just after its ``{{`` to the end of the line.
_CALL = r'(?s)^.*?,"?\{\{(Infobox[\s+][\w\s].*)$'
#: What an infobox call is read in: double brackets, a run of plain text, or one other character.
_CALL_TOKEN = r"(?s)\{\{|\[\[|\}\}|\]\]|[^{}\[\]|=]+|."


def _parameters(tokens: Column) -> Column:
    """The pieces of a call between ``|`` outside inner brackets, each as ``(name, value)``.

    Reading ends where a closing bracket has no opening one in the call.
    """
    none = F.lit(None).cast("string")

    def state(depth, name, text, done):
        return F.struct(depth.alias("depth"), name.alias("name"), text.alias("text"), done.alias("done"))

    def closed(s: Column) -> Column:
        return F.array_append(s["done"], F.struct(s["name"].alias("name"), s["text"].alias("value")))

    def read(s: Column, token: Column) -> Column:
        top = s["depth"] == 0
        depth = (s["depth"] + F.when(token.isin("{{", "[["), 1).when(token.isin("}}", "]]"), -1).otherwise(0)).cast("int")
        return (F.when((s["depth"] < 0) | (depth < 0), state(F.lit(-1), s["name"], s["text"], s["done"]))
                .when(top & (token == "|"), state(depth, none, F.lit(""), closed(s)))
                .when(top & (token == "=") & s["name"].isNull(), state(depth, s["text"], F.lit(""), s["done"]))
                .otherwise(state(depth, s["name"], F.concat(s["text"], token), s["done"])))

    start = state(F.lit(0), none, F.lit(""), F.array().cast("array<struct<name:string,value:string>>"))
    return F.aggregate(tokens, start, read, closed)


def infobox_attributes(lines: DataFrame) -> DataFrame:
    """``(title, template, position, name, value)``: one row per parameter of each line's named infobox.

    ``name`` is null for a parameter without ``=``. Repeated lines repeat their rows.
    """
    calls = lines.where(_named()).select(
        strip_control(F.regexp_extract("line", NAMED_INFOBOX, 1)).alias("title"),
        strip_control(F.regexp_extract("line", NAMED_INFOBOX, 2)).alias("template"),
        # exploding a one-element array keeps the tokens a column of their own, cut once
        F.explode(F.array(F.regexp_extract_all(F.regexp_extract("line", _CALL, 1), F.lit(_CALL_TOKEN), F.lit(0)))).alias("tokens"))
    pieces = calls.select("title", "template", F.posexplode(_parameters(F.col("tokens"))).alias("position", "p"))
    return pieces.where("position > 0").select(  # the first piece holds the template name
        "title", "template", "position", strip_control(F.col("p.name")).alias("name"),
        strip_control(F.col("p.value")).alias("value"))


def infobox_relations(facts: DataFrame, titles: DataFrame, edges: DataFrame) -> DataFrame:
    """``(title, name, target, linked)``: infobox parameters whose value names another page.

    ``facts`` are rows of :func:`infobox_attributes`. A value names a page as a
    whole or in a ``[[link]]``; pages are those of ``titles``. ``linked`` tells
    whether ``edges`` hold a link from ``title`` to ``target``. Every relation
    appears once.
    """
    mentions = F.array_distinct(F.array_append(link_targets(F.col("value")), strip_control(F.col("value"))))
    named = (facts.where(F.col("name").isNotNull()).select("title", "name", F.explode(mentions).alias("target"))
             .where(F.col("target") != "").distinct())
    pages = titles.select(F.col("title").alias("target")).distinct()
    links = edges.select(F.col("src").alias("title"), F.col("dst").alias("target"), F.lit(True).alias("linked")).distinct()
    return (named.join(pages, "target").join(links, ["title", "target"], "left")
            .select("title", "name", "target", F.coalesce("linked", F.lit(False)).alias("linked")))


def infobox_table(lines: DataFrame) -> DataFrame:
    """Typed table: ``line, kind, title, template`` (title and template null without a match)."""
    named = _named()
    return lines.select(
        "line", infobox_kind().alias("kind"),
        F.when(named, strip_control(F.regexp_extract("line", NAMED_INFOBOX, 1))).alias("title"),
        F.when(named, strip_control(F.regexp_extract("line", NAMED_INFOBOX, 2))).alias("template"))


def infobox_census(classified: DataFrame) -> DataFrame:
    """``(label, n)``: lines per kind plus a total row; empty input gives no rows.

    One rollup: the per-kind counts and the total come out of the same
    partially aggregated shuffle.
    """
    return (classified.rollup("kind").agg(F.count(F.lit(1)).alias("n"), F.grouping("kind").alias("g"))
            .select(F.when(F.col("g") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("kind")).alias("label"),
                    "n")
            .where(F.col("n") > 0))


def template_counts(templates: DataFrame) -> DataFrame:
    """Lines per template name (exact bytes and case)."""
    return templates.groupBy("template").agg(F.count(F.lit(1)).alias("n"))
