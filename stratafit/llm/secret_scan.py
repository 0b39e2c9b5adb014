"""Detect and mask credentials using known patterns and sliding-window Shannon entropy.

For each character class, candidates are the runs of its characters at least one window long. The
window slides over a candidate, updating its entropy from the two character counts that change.
Windows that reach the class's threshold are reported, so a key is detected even inside a long,
low-entropy string. An allow-list suppresses entropy false positives, but never a pattern match.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.llm.texts import map_texts

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """The location of a finding, as code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class SecretPattern(NamedTuple):
    """A regex rule that reports a match if its last group has at least ``least_length`` characters."""

    kind: str
    pattern: str
    least_length: int = 1


class CharacterClass(NamedTuple):
    """An entropy rule that flags ``window`` consecutive characters with entropy >= ``least_bits``."""

    kind: str
    characters: str
    window: int
    least_bits: float

    @property
    def pattern(self) -> str:
        return f"[{self.characters}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+))""",
        least_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

# About 95% of random windows reach these thresholds.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", window=24, least_bits=3.15),
    CharacterClass("entropy_base32", "A-Z0-9", window=20, least_bits=3.5),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=24, least_bits=4.0),
)

FIXED_POINT_SCALE = 1 << 40

# Each allow-list pattern matches either an entire benign candidate or one segment between
# separators. A high-entropy span is suppressed only if every segment it touches is allow-listed.
SEPARATOR_PATTERN = "[/_+-]"
ALLOW_LIST = (
    r"[0-9/_+-]+",  # numbers and dates
    r"[A-Z/_+-]+",  # constants
    r"(?:[a-z/_+-]|[A-Z](?=[a-z]{2}))+",  # words, camelCase names and paths
    r"(?:[/_+-]*(?:[A-Za-z][a-z]*[0-9]{0,2}|[A-Z]{2,}|[0-9]+)(?![^/_+-]))+[/_+-]*",  # slugs
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
    r"(?i:(?=.*(?:example|placeholder|abcdefgh|0123456789))[^/_+-]*)",  # placeholders and alphabets
)


@dataclass(frozen=True)
class SecretScanner:
    """Secret detection rules. ``shapes`` and ``classes`` must be valid in both Python ``re`` and RE2."""

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def scan(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Map the index of each row with findings to its spans, sorted by start, then rule order.

        The batch is prefiltered with Arrow, so Python only processes texts that a rule may match.
        An entropy span is dropped if it is contained in an earlier finding.
        """
        spans_by_row: dict[int, list[Span]] = {}
        for rule in (*self.shapes, *self.classes):
            matches = pc.match_substring_regex(texts, rule.pattern)
            for row in pc.indices_nonzero(matches).to_pylist():
                text, spans = texts[row].as_py(), spans_by_row.setdefault(row, [])
                if isinstance(rule, SecretPattern):
                    spans += _find_pattern_spans(text, rule)
                else:
                    spans += _drop_contained_spans(
                        self._entropy_spans(text, rule), spans
                    )
        sorted_spans = {
            row: sorted(spans, key=lambda span: span.start)
            for row, spans in spans_by_row.items()
        }
        return {row: spans for row, spans in sorted_spans.items() if spans}

    def _entropy_spans(self, text: str, rule: CharacterClass) -> Iterator[Span]:
        # Cache allow-list checks, since many spans may touch the same long segment.
        is_allowed = cache(self._is_allowed)
        for match in re.finditer(rule.pattern, text):
            if is_allowed(candidate := match[0]):
                continue
            is_high_entropy = (
                window_entropies(candidate, rule.window) >= rule.least_bits - 1e-9
            )
            segments = re.split(SEPARATOR_PATTERN, candidate)
            segment_ends = np.cumsum([len(segment) + 1 for segment in segments]) - 1
            for start, end in _windows_to_intervals(is_high_entropy, rule.window):
                first, last = np.searchsorted(segment_ends, [start, end])
                if not all(map(is_allowed, filter(None, segments[first : last + 1]))):
                    yield Span(rule.kind, match.start() + start, match.start() + end)

    def _is_allowed(self, string: str) -> bool:
        return any(re.fullmatch(pattern, string) for pattern in self.allow_list)


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a ``secrets`` column with the ``(kind, start, end)`` of every finding in ``text``.

    Null and empty texts have no findings. Rows are scanned independently, so duplicates are
    preserved. Other columns pass through, except that an existing ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = scanner.scan(texts)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], SPANS_ARROW_TYPE
        )

    return docs.withColumn("secrets", map_texts("text", scan_batch, SPANS_TYPE))


def mask_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = "<secret>"
) -> DataFrame:
    """Replace every finding in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping or adjacent findings are merged into one mask. Texts without findings, including
    nulls, are unchanged. If an ``n_chars`` column exists, it is recomputed for the masked texts.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        masked_texts = [None] * len(texts)
        for row, spans in scanner.scan(texts).items():
            text = texts[row].as_py()
            starts, ends = zip(
                *_merge_intervals((span.start, span.end) for span in spans)
            )
            masked_texts[row] = mask.join(
                text[a:b] for a, b in zip((0, *ends), (*starts, None))
            )
        return pa.array(masked_texts, pa.string())

    masked_col = map_texts("text", mask_batch, "string")
    updated_cols = {"text": F.coalesce(masked_col, "text")}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = F.coalesce(F.length(masked_col), "n_chars")
    return docs.withColumns(updated_cols)


def window_entropies(candidate: str, window: int) -> np.ndarray:
    """Compute the Shannon entropy of every full sliding window, in bits per character.

    The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``. Each
    step changes two counts: the entering character's, given by its preceding occurrences in the
    window, and the leaving character's, given by its following ones. The deltas are summed as
    fixed-point integers so that rounding errors do not accumulate.
    """
    code_points = np.frombuffer(candidate.encode("utf-32-le"), np.uint32)
    counts_before, counts_after = np.zeros(
        (2, len(code_points)), np.min_scalar_type(window)
    )
    for distance in range(1, window):
        is_equal = code_points[distance:] == code_points[:-distance]
        counts_before[distance:] += is_equal
        counts_after[:-distance] += is_equal
    terms = [
        round(count * math.log2(count or 1) * FIXED_POINT_SCALE)
        for count in range(window + 1)
    ]
    deltas = np.diff(terms)[counts_before]
    deltas[window:] -= np.diff(terms)[counts_after[:-window]]
    return (terms[window] - np.cumsum(deltas)[window - 1 :]) / (
        window * FIXED_POINT_SCALE
    )


def _windows_to_intervals(is_flagged: np.ndarray, window: int) -> list[list[int]]:
    runs = np.flatnonzero(np.diff(is_flagged, prepend=False, append=False)).reshape(
        -1, 2
    )
    return _merge_intervals((runs + [0, window - 1]).tolist())


def _find_pattern_spans(text: str, rule: SecretPattern) -> Iterator[Span]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        if len(match[match.re.groups]) >= rule.least_length:
            yield Span(rule.kind, *match.span())


def _drop_contained_spans(
    spans: Iterable[Span], existing_spans: Iterable[Span]
) -> list[Span]:
    """Drop spans contained in any of ``existing_spans``. ``spans`` must be sorted by start."""
    pending = sorted(existing_spans, key=lambda span: -span.start)
    max_end = 0
    uncovered_spans = []
    for span in spans:
        while pending and pending[-1].start <= span.start:
            max_end = max(max_end, pending.pop().end)
        if span.end > max_end:
            uncovered_spans.append(span)
    return uncovered_spans


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent intervals. The input must be sorted by start."""
    merged: list[list[int]] = []
    for start, end in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
