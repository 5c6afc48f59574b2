"""Links, categories and templates as the article text itself writes them.

``[[Oak#Leaves|oaks]]`` links to ``Oak``, ``[[Category:Trees]]`` puts the page
into a category, and ``{{cite|...}}`` calls a template. Comments hold none of
them. All three are read with regular expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiflow.functions.text import strip_control

COMMENT = r"(?s)<!--.*?-->"
#: A link's target: everything between ``[[`` and the next ``]]`` or ``|``, without brackets of its own.
LINK = r"\[\[([^\[\]|]++)(?:\]\]|\|)"
#: A template's name, likewise between braces.
TEMPLATE_CALL = r"\{\{([^{}|]++)(?:\}\}|\|)"
CATEGORY = "Category:"


def link_targets(text: Column) -> Column:
    """The trimmed targets of all links in ``text``, in order; some may be empty."""
    return F.transform(F.regexp_extract_all(text, F.lit(LINK), 1), strip_control)


def parse_wikitext(pages: DataFrame, text_col: str = "wikitext") -> DataFrame:
    """Replace ``wikitext`` by the lists ``links``, ``categories`` and ``templates``, in text order with repeats.

    A link counts up to its first ``#``; what is then empty is left out.
    """
    others = [c for c in pages.columns if c != text_col]
    text = F.regexp_replace(text_col, COMMENT, "")
    # exploding a one-element array keeps the matches a column of their own, found once
    found = pages.select(*others, F.explode(F.array(F.struct(
        link_targets(text).alias("targets"),
        F.transform(F.regexp_extract_all(text, F.lit(TEMPLATE_CALL), 1), strip_control).alias("templates")))).alias("f"))
    named = lambda names: F.filter(names, lambda name: name != "")
    is_category = lambda target: F.startswith(target, F.lit(CATEGORY))
    return found.select(
        *others,
        named(F.transform(F.filter("f.targets", lambda t: ~is_category(t)),
                          lambda t: strip_control(F.substring_index(t, "#", 1)))).alias("links"),
        named(F.transform(F.filter("f.targets", is_category),
                          lambda t: strip_control(F.substring(t, len(CATEGORY) + 1, 1 << 30)))).alias("categories"),
        named(F.col("f.templates")).alias("templates"))


def text_edges(parsed: DataFrame) -> DataFrame:
    """``(src, dst)`` of every link, for the link-graph and PageRank operators."""
    return parsed.select(F.col("title").alias("src"), F.explode("links").alias("dst"))
