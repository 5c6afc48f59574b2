"""String expressions shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: U+0000 through U+0020: the characters that trimming removes at both ends
#: (space, tab, line feed, carriage return and the other control characters).
CONTROL_CHARS = "".join(chr(i) for i in range(0x21))


def strip_control(col: Column) -> Column:
    """Trim every character up to U+0020 from both ends.

    Spark's one-argument ``trim`` only removes spaces; tabs and line breaks
    around XML text and padded fields must go too.
    """
    return F.trim(col, F.lit(CONTROL_CHARS))


#: Characters whose full lower-case mapping (Java's, used by Spark's
#: ``lower``) differs from the simple one-to-one Unicode mapping: capital I
#: with dot above, and capital sigma (lowered to a final sigma at word ends).
FULL_ONLY_UPPER = "\u0130\u03a3"
#: Their simple lower-case mappings, in the same order.
SIMPLE_LOWER = "i\u03c3"


def simple_lower(col: Column) -> Column:
    """Lower-case by Unicode simple case mapping, one character at a time."""
    return F.lower(F.translate(col, FULL_ONLY_UPPER, SIMPLE_LOWER))


def split_nonempty_fields(line: Column, sep: str = ",") -> Column:
    """Split at every ``sep``, drop fields that are empty before trimming, trim the rest.

    A field of only spaces survives as ``''``; ``a,,b`` gives ``[a, b]``.
    """
    fields = F.split(line, regex_literal(sep), -1)
    return F.transform(F.filter(fields, lambda f: F.length(f) > 0), strip_control)


def regex_literal(s: str) -> str:
    """``s`` as a Java regular expression that matches exactly ``s``."""
    return "".join("\\" + c if not c.isalnum() else c for c in s)
