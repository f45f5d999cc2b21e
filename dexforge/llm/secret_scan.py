"""Secret scans: known credential shapes, and high-entropy strings of any shape.

Candidate strings are runs of 20 or more characters that credentials are made of. A window of 20
characters slides over each; its Shannon entropy follows from character counts that change by one
character at a time. The threshold depends on the character class. An allow-list suppresses known
harmless shapes.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexforge.llm.keys import free_name
from dexforge.llm.rolling import text_bytes

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# A text without a match of this holds none of the above (linear-time engine; matches a little more).
MAYBE = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=])|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
# Bits per character that a window must reach: hexadecimal, one letter case with digits, mixed.
THRESHOLDS = {"hex": 3.1, "alnum": 3.6, "mixed": 3.7}
# Harmless high-entropy shapes: UUIDs, integrity digests, repository paths and file names, template variables.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"sha(1|256|384|512)-[A-Za-z0-9+/=]+",
    r"/?([A-Za-z_.-]+/)+[A-Za-z0-9_.-]{0,19}", r"[A-Za-z]+([_-][A-Za-z]+)*[_-]?[0-9]{1,4}", r"[0-9/+=_-]+",
)
# What a word or a number looks like, between the separators of a candidate string.
PLAIN = re.compile(r"[A-Za-z]*[0-9]{0,4}|[0-9]+")
NEVER = re.compile(r"(?!)")
CANDIDATE = np.zeros(256, bool)
CANDIDATE[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/_=-"]] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True

LOGS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """Largest Shannon entropy, in bits per character, of any window of a string."""
    counts: dict[str, int] = {}
    total = best = 0.0
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += LOGS[n + 1] - LOGS[n]
        counts[c] = n + 1
        if i >= window:
            old = text[i - window]
            n = counts[old]
            total += LOGS[n - 1] - LOGS[n]
            counts[old] = n - 1
        if i >= window - 1:
            best = max(best, math.log2(window) - total / window)
    return best


def random_looking(text: str, allowed: re.Pattern) -> bool:
    """True if a candidate string passes the entropy threshold of its class and no allowed shape fits it."""
    digits = any(c.isdigit() for c in text)
    if not digits or not any(c.isalpha() for c in text):
        return False
    if all(c in "0123456789abcdefABCDEF" for c in text):
        kind = "hex"
    elif text.isalnum() and (text.lower() == text or text.upper() == text):
        kind = "alnum"
    else:
        kind = "mixed"
    return highest_entropy(text) >= THRESHOLDS[kind] and not allowed.fullmatch(text)


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Credentials of the known shapes, as (start, rank of kind, end, kind) in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def left_over(text: str, covered: list[tuple[int, int]], allowed: re.Pattern) -> Iterator[tuple[int, int]]:
    """The secret parts of a candidate string outside the covered spans, which come in order.

    A part is secret if it looks random itself, or if the whole string does and the part is more than words and
    numbers. Allowed shapes count for the parts only: a known secret may make the whole string look like a path.
    """
    whole, at = random_looking(text, NEVER), 0
    for start, end in [*covered, (len(text), len(text))]:
        part = text[at : max(at, start)].strip("+/_=-")
        mixed = not all(map(PLAIN.fullmatch, re.split(r"[+/_=-]+", part)))
        if whole and mixed and not allowed.fullmatch(part) or random_looking(part, allowed):
            yield at, start
        at = max(at, end)


def scan_batch(texts: pa.Array, allowed: re.Pattern) -> list[list[tuple[int, int, int]]]:
    """Spans of each text as sorted (start, kind, end) in code points; empty lists for most texts."""
    data, offsets = text_bytes(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(pc.match_substring_regex(texts, MAYBE).fill_null(False).to_numpy(zero_copy_only=False)):
        found[i] = known_spans(texts[i].as_py())
    if not len(data):
        return found
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = CANDIDATE[data]
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    # A run may go on over the border of two texts.
    borders = offsets[1:-1]
    cut = borders[(inside[borders] == 1) & (inside[np.minimum(borders + 1, len(data))] == 1)]
    starts, ends = np.union1d(starts, cut), np.union1d(ends, cut)
    digits = np.concatenate([[0], np.cumsum(DIGIT[data])])
    long = (ends - starts >= WINDOW) & (digits[ends] > digits[starts])
    starts, ends = starts[long], ends[long]
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    doc, known, reach = -1, [], []
    for own, start, end in zip((np.searchsorted(offsets, starts, "right") - 1).tolist(), starts.tolist(), ends.tolist(), strict=True):
        if own != doc:
            # Known spans in order, and how far those up to each one reach.
            doc, known = own, list(found[own])
            reach = list(accumulate((b for _, _, b in known), max))
        word = data[start:end].tobytes().decode()
        random = random_looking(word, allowed)
        if not random and not known:
            continue
        at = int(points[start] - points[offsets[doc]])
        near = known[bisect_right(reach, at) : bisect_left(known, (at + len(word),))]
        covered = [(a - at, b - at) for a, _, b in near if at < b]
        parts = left_over(word, covered, allowed) if covered else [(0, len(word))] if random else []
        found[doc] += [(at + a, 3, at + b) for a, b in parts]
    return [sorted(x) for x in found]


def scan(docs: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED, name: str = "secrets") -> DataFrame:
    """Add an array of (start, end, kind) structs: the secrets of every whole text, in order.

    Positions count code points, ends are exclusive. Kinds: assign, access, hex, entropy. Spans of
    the first three may overlap each other; an entropy span never overlaps another, and of a string that
    holds a known secret it covers the rest. NULL and empty
    texts have none. Rows and other columns stay; a column called like `name` is replaced.
    """
    shapes = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"
    kept = [c for c in docs.columns if c.lower() != name.lower()]
    at = [c.lower() for c in kept].index(text.lower())
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allow = re.compile(shapes)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                spans = [[{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in x] for x in scan_batch(batch.column(at), allow)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], names=[*batch.schema.names, name])

    from pyspark.sql.types import StructField, StructType, _parse_datatype_string

    source = docs.select(*[docs[c] for c in kept])
    schema = StructType([*source.schema.fields, StructField(name, _parse_datatype_string("array<struct<start:int,end:int,kind:string>>"))])
    return source.mapInArrow(run, schema)


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Replace every secret of a text by `mask`; secrets that overlap or touch become one. NULL stays NULL."""
    spans = free_name(docs, "secrets")
    found = scan(docs, text, allowed, spans)
    t = F.col(text)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    # Spans come in order; text before each is kept unless an earlier span covers it.
    masked = F.aggregate(spans, start, lambda a, s: F.struct(
        F.when((s["start"] > a["end"]) | (a["end"] == 0), F.concat(a["text"], F.substring(t, a["end"] + 1, F.greatest(s["start"] - a["end"], F.lit(0))), F.lit(mask))).otherwise(a["text"]).alias("text"),
        F.greatest(a["end"], s["end"]).alias("end")))
    rest = F.substring(t, masked["end"] + 1, F.length(t))
    return found.withColumn(text, F.when(F.size(spans) > 0, F.concat(masked["text"], rest)).otherwise(t)).drop(spans)
