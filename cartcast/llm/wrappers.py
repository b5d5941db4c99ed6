"""Wrapper induction: infer union-free regular expressions over web page tokens by sequence alignment.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web Sites", 2001. An
expression consists of elements, text slots and groups, each of which may be optional or repeated; there is no
alternation. Each page starts as an expression that matches only its own tags. Pages are then merged into a *wrapper*
one at a time: the two are aligned, and each mismatch generalizes the wrapper just enough to match both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

# Labels for a plain text slot, a slot that is almost entirely link text, and a group.
TEXT, LINK, GROUP = "#text", "#link", ""

# Maximum length of a sibling run to try as a repeated group, and the search window for mismatches and repeats.
_MAX_PERIOD = 4
_MAX_LOOKAHEAD = 16


class Pattern:
    """A pattern tree node: an element or group with child ``parts``, or a slot with its matched values in ``fills``.

    ``paths`` holds a hash of each path from this node to a slot, used to estimate similarity without an alignment.
    """

    def __init__(
        self,
        label: str,
        parts: Sequence[Pattern] = (),
        optional: bool = False,
        repeated: bool = False,
    ):
        self.label = label
        self.parts = parts
        self.optional = optional
        self.repeated = repeated
        self.fills: list = []
        child_paths = {path for part in parts for path in part.paths}
        self.paths = (
            child_paths
            if label == GROUP
            else {hash((label, path)) for path in child_paths or [0]}
        )

    def __str__(self) -> str:
        inner = " ".join(map(str, self.parts))
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return (
            f"{self.label}({inner}){quantifier}"
            if self.parts
            else self.label + quantifier
        )

    def outline(self) -> list:
        """Serialize the pattern to nested lists, excluding ``fills``."""
        return [
            self.label,
            int(self.optional),
            int(self.repeated),
            *(part.outline() for part in self.parts),
        ]

    @classmethod
    def from_outline(cls, outline: list) -> Pattern:
        label, optional, repeated, *parts = outline
        return cls(
            label,
            [cls.from_outline(part) for part in parts],
            bool(optional),
            bool(repeated),
        )

    def slots(self) -> Iterator[Pattern]:
        if self.label in (TEXT, LINK):
            yield self
        for part in self.parts:
            yield from part.slots()

    def repeats(self, other: Pattern) -> bool:
        """Return whether ``other`` is a repeat of this pattern: they share a label and most of their paths."""
        return self.label == other.label and 3 * len(self.paths & other.paths) > len(
            self.paths
        ) + len(other.paths)

    def overlap(self, other: Pattern) -> float:
        """Return the overlap coefficient: the number of shared paths divided by the size of the smaller path set."""
        return len(self.paths & other.paths) / min(len(self.paths), len(other.paths))

    def absorb(self, other: Pattern) -> None:
        """Merge ``other`` in place so this pattern matches all that either did, taking over its parts and fills."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.paths |= other.paths
        self.fills += other.fills
        if other.parts:
            self.parts = _align_sequences(self.parts, other.parts)
            if self.label == self.parts[0].label == GROUP and len(self.parts) == 1:
                self.parts = self.parts[0].parts


def _run_repeats_at(run: Sequence[Pattern], parts: Sequence[Pattern], pos: int) -> bool:
    return pos + len(run) <= len(parts) and all(
        pattern.repeats(parts[pos + offset]) for offset, pattern in enumerate(run)
    )


def _has_unique_labels(siblings: Sequence[Pattern]) -> bool:
    return len({sibling.label for sibling in siblings}) == len(siblings)


def _collapse_adjacent_repeats(siblings: Sequence[Pattern]) -> list[Pattern]:
    result: list[Pattern] = []
    for sibling in siblings:
        if result and result[-1].repeats(sibling):
            result[-1].absorb(sibling)
            result[-1].repeated = True
        else:
            result.append(sibling)
    return result


def _collapse_periodic_repeats(siblings: Sequence[Pattern]) -> list[Pattern]:
    result, pos = [], 0
    while pos < len(siblings):
        periods = range(2, min(_MAX_PERIOD, (len(siblings) - pos) // 2) + 1)
        runs = filter(
            _has_unique_labels, (siblings[pos : pos + size] for size in periods)
        )
        period = next(
            (
                len(run)
                for run in runs
                if _run_repeats_at(run, siblings, pos + len(run))
            ),
            1,
        )
        run, pos = siblings[pos : pos + period], pos + period
        result.append(Pattern(GROUP, run, repeated=True) if period > 1 else run[0])
        while period > 1 and _run_repeats_at(run, siblings, pos):
            result[-1].absorb(Pattern(GROUP, siblings[pos : pos + period]))
            pos += period
    return result


def _flatten_groups(pattern: Pattern) -> Sequence[Pattern]:
    return (
        [member for part in pattern.parts for member in _flatten_groups(part)]
        if pattern.label == GROUP
        else [pattern]
    )


def _collapse_unordered_repeats(siblings: Sequence[Pattern]) -> list[Pattern]:
    """Collapse siblings that recur in any order (e.g. paragraphs and lists) into a repeated group of optional parts."""
    result: list[Pattern] = []
    for sibling in siblings:
        sibling_parts = _flatten_groups(sibling)
        preceding = (
            (pos, member)
            for pos in reversed(range(len(result)))
            for member in reversed(_flatten_groups(result[pos]))
        )
        group_start = min(
            (
                pos
                for pos, member in islice(preceding, _MAX_LOOKAHEAD)
                if any(map(member.repeats, sibling_parts))
            ),
            default=None,
        )
        if group_start is None:
            result.append(sibling)
            continue
        members = _flatten_groups(Pattern(GROUP, result[group_start:]))
        for part in sibling_parts:
            if matching_member := next(filter(part.repeats, members), None):
                matching_member.absorb(part)
            else:
                members.append(part)
        for member in members:
            member.optional = True
        result[group_start:] = [Pattern(GROUP, members, repeated=True)]
    return result


def collapse_repeats(siblings: Sequence[Pattern]) -> list[Pattern]:
    """Collapse each repeating sibling or run of siblings into a single repeated pattern."""
    result = _collapse_adjacent_repeats(siblings)
    return (
        result
        if _has_unique_labels(result)
        else _collapse_unordered_repeats(_collapse_periodic_repeats(result))
    )


def _collect_labels(parts: Sequence[Pattern]) -> set[str]:
    return {member.label for part in parts for member in _flatten_groups(part)}


def _is_similar(left: Pattern, right: Pattern) -> bool:
    return left.label == right.label and left.overlap(right) >= 0.5


def _has_same_label(left: Pattern, right: Pattern) -> bool:
    return left.label == right.label != GROUP


def _next_alignment_unit(
    parts: Sequence[Pattern], pos: int, target: Pattern
) -> tuple[Pattern, int]:
    """Return the pattern to align with ``target`` and its part count: one part, or a run matching the target group."""
    if target.label == GROUP and _run_repeats_at(target.parts, parts, pos):
        return Pattern(GROUP, parts[pos : pos + len(target.parts)]), len(target.parts)
    return parts[pos], 1


def _find_next_match(
    left: Sequence[Pattern],
    right: Sequence[Pattern],
    is_match: Callable[[Pattern, Pattern], bool],
) -> tuple[int, int] | None:
    """Return how many parts to skip on each side to reach the nearest match, or None if there is no match."""
    for total_skipped in range(len(left) + len(right) - 1):
        for i in range(
            max(0, total_skipped - len(right) + 1), min(total_skipped + 1, len(left))
        ):
            j = total_skipped - i
            if is_match(
                _next_alignment_unit(left, i, right[j])[0],
                _next_alignment_unit(right, j, left[i])[0],
            ):
                return i, j
    return None


def _align_sequences(
    left: Sequence[Pattern], right: Sequence[Pattern]
) -> list[Pattern]:
    """Align two sequences into one, merging matching parts and marking unmatched parts as optional."""
    merged, i, j = [], 0, 0

    def append_as_optional(parts: Sequence[Pattern]) -> None:
        for part in parts:
            part.optional = True
        merged.extend(parts)

    while i < len(left) and j < len(right):
        if not _is_similar(left[i], right[j]):
            lookahead = left[i : i + _MAX_LOOKAHEAD], right[j : j + _MAX_LOOKAHEAD]
            shared_labels = _collect_labels(lookahead[0]) & _collect_labels(
                lookahead[1]
            )
            next_match = shared_labels and (
                _find_next_match(*lookahead, _is_similar)
                or _find_next_match(*lookahead, _has_same_label)
            )
            skip_left, skip_right = next_match or (
                (1, 0) if len(left) - i > len(right) - j else (0, 1)
            )
            append_as_optional([*lookahead[0][:skip_left], *lookahead[1][:skip_right]])
            i, j = i + skip_left, j + skip_right
            if not next_match:
                continue
        (left_unit, left_size), (right_unit, right_size) = _next_alignment_unit(
            left, i, right[j]
        ), _next_alignment_unit(right, j, left[i])
        left_unit.absorb(right_unit)
        merged.append(left_unit)
        i, j = i + left_size, j + right_size
    append_as_optional([*left[i:], *right[j:]])
    return merged if len(merged) == len(left) else _collapse_unordered_repeats(merged)


def infer(pages: Sequence[Pattern]) -> list[Pattern]:
    """Merge each page into the most similar wrapper, or start a new one if none matches. Return each page's wrapper."""
    wrappers: list[Pattern] = []
    page_wrappers = []
    for page in pages:
        nearest = max(wrappers, key=page.overlap, default=None)
        if nearest and _is_similar(nearest, page):
            nearest.absorb(page)
        else:
            wrappers.append(nearest := page)
        page_wrappers.append(nearest)
    return page_wrappers
