"""Secrets in texts: strong patterns, and weak ones that count only in company.

Three patterns speak for themselves: a value assigned to a secret's name, an
access identifier and a long hexadecimal string.  Others (a bare key, a service
address, an account name) are harmless alone.  They are reported when parts that
complete each other lie in one scope: a key with an access identifier, an address
with a secret, an account with a password.  A scope is a paragraph, or a block of
settings with all its blank lines; how far apart the parts stand doesn't matter.

Positions are code points, the end exclusive.  A null or empty text has no
spans; texts of any length take time in proportion to it; repeated rows are scanned each on its own; other columns are not read.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .arrow_text import slices, text_bytes

STRONG = ("assign", "access", "hex")
KINDS = (*STRONG, "key", "endpoint", "account")
MIN_ASSIGNED = 12

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KEY = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=])")
KEY_NEEDS = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]")))  # tested on what is long enough, as texts may be one long run
ENDPOINT = re.compile(r"""(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""")
ACCOUNT = re.compile(r"""\b(?:user(?:name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.ASCII | re.IGNORECASE)
BLANK = re.compile(r"\n(?:[^\S\n]*\n)+")
# A named value, a comment or a value alone; a blank line between two of them doesn't end a block of settings.
SETTING = re.compile(r"""[^\S\n]*(?:(?:[-*]\x20+)?["']?[\w.-]+(?:\x20[\w.-]+){0,4}["']?\x20*[:=]|#|//|;|(?!\[)\S+[^\S\n]*(?:\n|\Z))""")

# What a weak part needs beside it.
COMPLEMENTS = {
    "key": ("access", "endpoint", "account"),
    "endpoint": ("assign", "access", "key"),
    "account": ("assign", "key"),
}
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
IS_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
IS_KEY = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"

Span = tuple[int, int, int]


def _with_run(member: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Which texts hold ``length`` successive bytes of a class; a cheap test before a pattern."""
    total = np.concatenate([[0], np.cumsum(member, dtype=np.int32)])
    at = np.flatnonzero(total[length:] - total[:-length] == length) if len(member) >= length else np.zeros(0, int)
    hit = np.zeros(len(offsets) - 1, bool)
    hit[np.searchsorted(offsets, at, "right") - 1] = True  # a run over two texts only costs a vain search
    return hit


def scope_ends(text: str) -> list[int]:
    """Where a blank line ends a scope."""
    return [
        m.start()
        for m in BLANK.finditer(text)
        if not (SETTING.match(text, text.rfind("\n", 0, m.start()) + 1) and SETTING.match(text, m.end()))
    ]


def link_parts(text: str, strong: list[Span], weak: list[Span]) -> list[Span]:
    """The weak spans that have a complement in their scope."""
    ends = scope_ends(text)
    held = {(bisect_left(ends, start), KINDS[kind]) for kind, start, _ in strong + weak}
    return [
        (kind, start, end)
        for kind, start, end in weak
        if any((bisect_left(ends, start), other) in held for other in COMPLEMENTS[KINDS[kind]])
    ]


def find_secrets(text: str, hexes: bool = True, keys: bool = True) -> list[Span]:
    """All reported spans as (kind number, start, end), by start and then kind."""
    strong: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        strong += [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        strong += [(1, *m.span()) for m in ACCESS.finditer(text)]
    if hexes:
        strong += [(2, *m.span()) for m in HEX.finditer(text)]
    weak: list[Span] = []
    if keys:
        weak += [(3, *m.span()) for m in KEY.finditer(text) if all(need.search(m[0]) for need in KEY_NEEDS)]
    if strong or weak:
        weak += [(4, *m.span()) for m in ENDPOINT.finditer(text)] if "://" in text else []
        weak += [(5, *m.span()) for m in ACCOUNT.finditer(text)]
    taken = sorted(s[1:] for s in strong)
    reach = max((b - a for a, b in taken), default=0)
    free = []
    for kind, start, end in weak:
        i = bisect_left(taken, (start - reach, 0))
        while i < len(taken) and taken[i][0] < end and taken[i][1] <= start:
            i += 1
        if i == len(taken) or taken[i][0] >= end:
            free.append((kind, start, end))
    return sorted(strong + (link_parts(text, strong, free) if free else []), key=lambda s: (s[1], s[0]))


def _scan(texts: pa.Array) -> pa.Array:
    counts, kinds, starts, ends = [0], [], [], []
    for _, _, data, offsets in slices(*text_bytes(texts)):
        raw, bounds = data.tobytes(), offsets.tolist()
        hexes, keys = _with_run(IS_HEX[data], offsets, 16).tolist(), _with_run(IS_KEY[data], offsets, 32).tolist()
        for i in range(len(bounds) - 1):
            spans = find_secrets(raw[bounds[i] : bounds[i + 1]].decode(), hexes[i], keys[i])
            kinds += [KINDS[k] for k, _, _ in spans]
            starts += [a for _, a, _ in spans]
            ends += [b for _, _, b in spans]
            counts.append(len(kinds))
    names = ["kind", "start", "end"]
    spans = pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names
    )
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)


def secret_spans(text: Column | str) -> Column:
    """An array of ``(kind, start, end)`` for each text, by start and then kind."""
    return F.arrow_udf(_scan, SPANS)(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the full list of the secrets in every document."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    strong = F.filter("found", lambda s: s["kind"].isin(*STRONG))
    return found.select(
        "doc_id",
        *[_count(kind) for kind in STRONG],
        F.sha2(_listed(strong), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every reported span replaced by ``mask``; overlapping spans become one."""

    def blank(texts: pa.Array) -> pa.Array:
        spans, out = _scan(texts), []
        for i, found in enumerate(spans):
            text = texts[i].as_py()
            if len(found):
                kept, at = [], 0
                for span in found.as_py():
                    if span["end"] > at:
                        kept += [text[at : span["start"]], mask] if span["start"] >= at and (at == 0 or span["start"] > at) else []
                        at = span["end"]
                text = "".join(kept) + text[at:]
            out.append(text)
        return pa.array(out, pa.string())

    return docs.withColumn("text", F.arrow_udf(blank, "string")("text"))
