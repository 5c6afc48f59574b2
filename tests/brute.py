"""Plain-Python versions of the operators, written for clarity, used as test oracles."""

from __future__ import annotations

import math
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import regex

CONTROL = "".join(chr(i) for i in range(0x21))


def frame(text: str, start="<page>", end="</page>"):
    out = []
    i = text.find(start)
    while i >= 0:
        e = text.find(end, i)
        n = text.find(start, i + 1)
        if e >= 0 and (n < 0 or e < n):
            out.append((i, text[i:e + len(end)]))
        i = n
    return out


def _own_text(el) -> str:
    parts = [el.text or ""] + [child.tail or "" for child in el]
    return "".join(parts).strip(CONTROL)


def parse_page(xml: str) -> dict:
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return dict(title=None, revision_ts=None, categories=None, crosslanguages=None,
                    has_revision=None, malformed=True)
    titles = root.findall("title")
    revs = root.findall("revision")
    rec = dict(title=_own_text(titles[0]) if titles else None, has_revision=bool(revs),
               malformed=False, revision_ts=None, categories=None, crosslanguages=None)
    if revs:
        r = revs[0]
        ts = r.findall("timestamp")
        rec["revision_ts"] = _own_text(ts[0]) if ts else None
        rec["categories"] = [_own_text(c) for c in r.findall("category")]
        rec["crosslanguages"] = [_own_text(c) for c in r.findall("crosslanguage")]
    return rec


def pages_from_chunks(rows):
    """rows: iterable of (dump, chunk_no, text) -> list of page dicts with dump and start."""
    by_dump = defaultdict(list)
    for d, c, t in rows:
        by_dump[d].append((c, t))
    out = []
    for d, pieces in by_dump.items():
        text = "".join(t for _, t in sorted(pieces))
        for start, xml in frame(text):
            out.append(dict(dump=d, start=start, xml=xml, **parse_page(xml)))
    return out


def split_fields(line: str):
    return [f.strip(CONTROL) for f in line.split(",") if f != ""]


def edges(lines):
    out = []
    for line in lines:
        f = split_fields(line)
        for k in range(0, len(f) - 1, 2):
            out.append((f[k], f[k + 1]))
    return out


def pagerank(edge_list, rounds=10, d=0.85, s=10000.0, history=False):
    out_deg = Counter(u for u, _ in edge_list)
    vertices = {u for u, _ in edge_list} | {v for _, v in edge_list}
    r = {v: s for v in vertices}
    hist = []
    for _ in range(rounds):
        acc = defaultdict(float)
        for u, v in edge_list:
            acc[v] += r[u] / out_deg[u]
        r = {v: s * (1 - d) + d * acc.get(v, 0.0) for v in vertices}
        hist.append(dict(r))
    return hist if history else r


NO_NAME = re.compile(r"\{\{Infobox(\||l\s[^\w+])", re.ASCII)
NAMED = re.compile(r'^(.*?),"?\{\{Infobox[\s+]([\w\s]+)', re.ASCII | re.DOTALL)


def infobox(line: str):
    kind = "no_template" if NO_NAME.search(line) else "template"
    m = NAMED.search(line)
    if m:
        return kind, m.group(1).strip(CONTROL), m.group(2).strip(CONTROL)
    return kind, None, None


_DELIM = regex.compile(r'(?s)[^0-9]\$|\{.+?\}\p{P}|\p{S}|[ \t\n\x0B\f\r]+|[,*?:!;]|\."')


def tokens(line):
    if line is None:
        return None
    if line == "":
        return [""]
    parts = _DELIM.split(line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def pairs(toks, window=2):
    out = []
    if toks is None:
        return out
    for i, a in enumerate(toks):
        if not a:
            continue
        for j in range(max(0, i - window), min(len(toks), i + window + 1)):
            if j != i and toks[j]:
                out.append((i, j, a, toks[j]))
    return out


#: First day of each page-age range, in days before the as-of date.
AGE_RANGES = {
    0: "Recent", 60: "Two months and old", 120: "Four months and old", 180: "Six months and old",
    270: "Nine months and old", 365: "One year and old", 545: "One.Six years and old", 730: "Two years and old",
    1095: "Three years and old", 1460: "Four years and old", 1826: "Five years and old", 2190: "Six years and old",
    2555: "Seven years and old", 2920: "Eight years and old", 3650: "Ten years and old",
}


def age_bucket(age):
    if age is None or age < 0:
        return "Date Unknown"
    return AGE_RANGES[max(low for low in AGE_RANGES if low <= age)]


def close(a, b, rel=1e-9):
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
