"""Search for credentials in texts: known patterns, and strings too random to be words."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.text import read_documents

Span = tuple[int, int, str]

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds of spans in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Characters in a window, and the bits a character from which a window of each class counts as random.
#: Joined words mostly stay below the limits for letters: about 99 of 100 runs of four words do.
WINDOW = 20
LEAST_BITS = {"hex": 3.0, "mixed": 3.7, "one case": 3.7, "both cases": 3.9}
#: Public identifiers that look random: UUIDs, and paths or names of words joined by separators.
ALLOWED = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|(?:[A-Za-z]+[/_-])+[A-Za-z]+|(?:[0-9]+[/_-])+[0-9]+")
#: The entropy of a window is ``log2(WINDOW)`` less its characters' summed cost over ``WINDOW``.
_COST = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]
_COST_LIMITS = {kind: WINDOW * (math.log2(WINDOW) - bits) + 1e-9 for kind, bits in LEAST_BITS.items()}
_MOST_COST = max(_COST_LIMITS.values())


_GROUPS = {c: group for group, chars in enumerate(("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+/_-=")) for c in chars}


def window_class(groups: list[int]) -> str | None:
    """Class of a window, by its number of digits, a-f, g-z, A-F, G-Z and other characters.

    Numbers alone have none, nor have letters with separators but no digits: those are names and paths.
    """
    digits, low_hex, low, high_hex, high, other = groups
    if digits and digits + other < WINDOW:
        return "hex" if WINDOW - digits in (low_hex, high_hex) else "mixed"
    if digits or other:
        return None
    return "both cases" if low_hex + low and high_hex + high else "one case"


def random_stretches(candidate: str) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch covered by windows whose Shannon entropy reaches the limit of their class."""
    counts, groups = Counter(candidate[:WINDOW]), [0] * 6
    for c in candidate[:WINDOW]:
        groups[_GROUPS[c]] += 1
    cost = sum(_COST[n] for n in counts.values())
    start = end = -1
    for at in range(len(candidate) - WINDOW + 1):
        if at:
            # One character leaves the window and one enters.
            gone, come = candidate[at - 1], candidate[at + WINDOW - 1]
            cost += _COST[counts[gone] - 1] - _COST[counts[gone]]
            counts[gone] -= 1
            cost += _COST[counts[come] + 1] - _COST[counts[come]]
            counts[come] += 1
            groups[_GROUPS[gone]] -= 1
            groups[_GROUPS[come]] += 1
        if cost <= _MOST_COST and (kind := window_class(groups)) and cost <= _COST_LIMITS[kind]:
            if at > end:
                if end > 0:
                    yield start, end
                start = at
            end = at + WINDOW
    if end > 0:
        yield start, end


def find_secrets(text: str | None, allowed: Collection[str] = ()) -> list[Span]:
    """All spans in order of start, then kind; positions count code points, the end is exclusive."""
    text = text or ""
    spans: list[Span] = []
    if "=" in text or ":" in text:
        spans += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    known = list(spans)
    for m in _CANDIDATE.finditer(text):
        if m[0] not in allowed and not ALLOWED.fullmatch(m[0]):
            for start, end in random_stretches(m[0]):
                start, end = m.start() + start, m.start() + end
                if not any(a <= start and end <= b for a, b, _ in known):
                    spans.append((start, end, "random"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, text: str = "text", allowed: Collection[str] = ()) -> DataFrame:
    """Add ``secrets``, the spans found in each whole text, as ``array<struct<start, end, kind>>``.

    ``allowed`` lists strings that are known to be harmless; they are suppressed among the random
    ones only. A null or empty text has no spans. Other columns stay, but for an earlier one of this name.
    """
    harmless = frozenset(allowed)

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "kind": kind} for a, b, kind in find_secrets(t, harmless)] for t in texts])

    return docs.withColumn("secrets", scan(F.col(text)))


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind in brackets."""
    if text is None:
        return None
    kept, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            kept += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def mask_secrets(docs: DataFrame, text: str = "text", allowed: Collection[str] = ()) -> DataFrame:
    """Replace every secret in a text column; all other columns stay."""
    harmless = frozenset(allowed)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t, find_secrets(t, harmless)) for t in texts], dtype=object)

    return docs.withColumn(text, mask(F.col(text)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of secrets for every document."""
    found = scan_secrets(read_documents(spark, folder).select("doc_id", "text")).select("doc_id", "secrets")
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in KINDS]
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    known = listed.format("filter(secrets, s -> s.kind != 'random')")
    return found.select("doc_id", *counts, F.expr(f"sha2({known}, 256) as base_sha256"), F.expr(f"{listed.format('secrets')} as spans"))
