"""Detect credentials in text by pattern and entropy, using only Spark's built-in functions.

Three regexes match assignments, access keys and long hexadecimal strings. In addition, every long run of key characters
is a candidate, and is reported if any sliding window reaches the entropy threshold for its character class, unless it
matches the allow-list. The whole scan is a single per-row expression and requires no shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    char,
    coalesce,
    concat,
    element_at,
    exists,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from cartcast.llm.columns import let, text_or_empty

# Spans with the same start offset are sorted in this order.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST_ASSIGNED_VALUE = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"

# Entropy candidates that match any of these patterns are not reported.
ALLOW_LIST = (
    # Numbers, dates and the like.
    r"^[0-9+/_=-]++$",
    # Words, names, paths and identifiers made of words, optionally with short numbers between their parts.
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{3,}+(?![0-9])|[+/_=-]++"
    + r"|(?<![A-Za-z0-9])[A-Za-z]?[0-9]{0,8}+(?![A-Za-z0-9]))++[0-9]{0,4}$",
    # UUIDs.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Subresource-integrity hashes.
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential letters or digits.
    r"(?i)example|placeholder|changeme|x{8}|abcdefghij|0123456789",
)

# Entropy is summed in fixed point, in units of this fraction of a bit, so rounding errors do not accumulate.
_FIXED_POINT_UNIT = 2**-32


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy threshold, in bits per character, at which a window is considered random."""

    alphabet: str
    bits: float


@dataclass(frozen=True)
class EntropyRules:
    """Settings for entropy-based detection.

    A candidate uses the first of ``classes`` that contains all its characters. The ``bits`` thresholds are tuned to the
    window size.
    """

    window: int = 20
    classes: Sequence[CharacterClass] = (
        CharacterClass(string.hexdigits, 3.0),
        CharacterClass(string.ascii_uppercase + string.digits, 3.5),
        CharacterClass(string.ascii_lowercase + string.digits, 3.6),
        CharacterClass(string.ascii_letters + string.digits + "+/_-=", 3.8),
    )
    allow_list: Sequence[str] = ALLOW_LIST


def _running_totals(amounts: Column) -> Column:
    """Return the cumulative sums of a non-empty array.

    Appending to an array copies it, so the sums are computed in blocks: n matches cost O(n^1.5) instead of O(n^2).
    """

    def add_block(totals: Column, block: Column) -> Column:
        sums = aggregate(
            block,
            F.slice(totals, -1, 1),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return concat(totals, F.slice(sums, 2, size(block)))

    block_size = ceil(sqrt(size(amounts))).cast("int")
    blocks = transform(
        sequence(lit(1), size(amounts), block_size),
        lambda start: F.slice(amounts, start, block_size),
    )
    return F.slice(aggregate(blocks, array(lit(0)), add_block), 2, size(amounts))


def _find_match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return the leftmost non-overlapping matches, with offsets derived from cumulative match and gap lengths."""

    def build_span(value: Column, end: Column) -> Column:
        start = (end - length(value)).alias("start")
        return struct(
            start,
            lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        end_offsets = when(
            size(matches) > 0, let(segment_lengths, _running_totals)
        ).otherwise(array())
        return zip_with(matches, end_offsets, build_span)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def peak_entropy(candidate: Column, window_size: int) -> Column:
    """Return the maximum sliding-window Shannon entropy of a string, in bits per character.

    ``candidate`` must be ASCII and at least ``window_size`` characters long.

    The entropy is ``log2(window_size) - sum(c * log2(c)) / window_size`` over the character counts. Each slide
    decrements one count and increments one, updating the sum from a lookup table. Counts are stored as the code points
    of a string with one position per character, because ``overlay`` is much faster than updating an array element.
    """
    terms = [
        round(count * math.log2(max(count, 1)) / _FIXED_POINT_UNIT)
        for count in range(window_size + 1)
    ]
    term_lookup = array(*(lit(value).cast("long") for value in terms))

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def update_count(state: Column, slot: Column, delta: int) -> Column:
        def apply_delta(count: Column) -> Column:
            counts = overlay(state["counts"], char(count + delta), slot, 1)
            return build_state(
                counts,
                state["total"] - term_lookup[count] + term_lookup[count + delta],
                state["lowest"],
            )

        return let(F.ascii(substring(state["counts"], slot, 1)), apply_delta)

    def update_min(state: Column) -> Column:
        return build_state(
            state["counts"], state["total"], least(state["lowest"], state["total"])
        )

    def find_min_total(slots: Column) -> Column:
        def slide_window(state: Column, shift: Column) -> Column:
            return let(
                update_count(update_min(state), shift["out"], -1),
                lambda acc: update_count(acc, shift["in"], 1),
            )

        empty_state = build_state(
            lit("\0" * 128), lit(0).cast("long"), term_lookup[window_size]
        )
        initial_state = aggregate(
            F.slice(slots, 1, window_size),
            empty_state,
            lambda state, slot: update_count(state, slot, 1),
        )
        incoming_slots = F.slice(slots, window_size + 1, size(slots))
        shifts = transform(
            incoming_slots,
            lambda slot, i: struct(slots[i].alias("out"), slot.alias("in")),
        )
        return aggregate(shifts, initial_state, slide_window, update_min)["lowest"]

    min_total = let(
        transform(split(candidate, ""), lambda character: F.ascii(character) + 1),
        find_min_total,
    )
    return math.log2(window_size) - min_total * _FIXED_POINT_UNIT / window_size


def _is_high_entropy(candidate: Column, rules: EntropyRules) -> Column:
    thresholds = (
        when(translate(candidate, char_class.alphabet, "") == "", char_class.bits)
        for char_class in rules.classes
    )
    is_allowed = exists(
        array(*map(candidate.rlike, rules.allow_list), lit(False)),
        lambda matched: matched,
    )
    return when(is_allowed, False).otherwise(
        peak_entropy(candidate, rules.window) >= coalesce(*thresholds)
    )


def secret_spans(text: Column | str, rules: EntropyRules = EntropyRules()) -> Column:
    """Return detected secrets as an array of ``kind, start, end``, sorted by start and then in ``KINDS`` order.

    Offsets are in code points and ``end`` is exclusive. Spans of different kinds may overlap. The allow-list only
    suppresses ``entropy`` spans.
    """
    if not 2 <= rules.window <= 127:
        raise ValueError("the entropy window must be from 2 to 127 characters")

    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], ASSIGNMENT, 2))
            >= SHORTEST_ASSIGNED_VALUE
        )

    def find_spans(full_text: Column) -> Column:
        candidates = _find_match_spans(
            full_text, f"[A-Za-z0-9+/_-]{{{rules.window},}}={{0,2}}", "entropy"
        )
        return concat(
            F.filter(
                _find_match_spans(full_text, ASSIGNMENT, "assign"), has_min_value_length
            ),
            _find_match_spans(full_text, ACCESS_KEY, "access"),
            _find_match_spans(full_text, HEX_STRING, "hex"),
            F.filter(candidates, lambda match: _is_high_entropy(match["value"], rules)),
        )

    def to_output_span(match: Column) -> Column:
        bounds = (match[name].cast("long").alias(name) for name in ("start", "end"))
        return struct(array(*map(lit, KINDS))[match["kind"]].alias("kind"), *bounds)

    return transform(sort_array(let(text_or_empty(text), find_spans)), to_output_span)


def scan_secrets(
    documents: DataFrame,
    rules: EntropyRules = EntropyRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with each row's ``secret_spans``, replacing any existing column of that name.

    Texts are scanned in full regardless of length. Null or empty text yields no spans. Rows are processed
    independently, so nulls in other columns, duplicate rows and empty input pass through.
    """
    return documents.withColumn("spans", secret_spans(text_column, rules))
