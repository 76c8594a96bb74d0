"""Estimate guessability, based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016).

The model assumes an attacker who combines dictionary words, dates, repeats, keyboard walks and brute force.
A value is scored by its minimum-cost segmentation into these patterns, in bits (log2 of the number of guesses).
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence
from math import inf, log2
from operator import attrgetter
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import ahocorasick

# Per-segment overhead for choosing one of the five segment kinds.
SEGMENT_BITS = log2(5)

_MAX_REPEAT_UNIT_LENGTH = 32
_MAX_KEYBOARD_WALK_LENGTH = 24
_YEAR_BITS = log2(200)
_DAY_BITS = log2(366)

_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
# Maps leetspeak substitutions back to letters.
_LEET_TABLE = str.maketrans("4@31!05$7", "aaeiiosst")

# Character classes in the brute-force search space, as (pattern, size).
_CHARACTER_CLASSES = (("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10), ("[^a-zA-Z0-9]", 33))

# US keyboard rows, as (unshifted keys, shifted keys, indent in half-key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
_KEY_POSITIONS = {
    key: complex(indent + 2 * column, row)
    for row, (*layers, indent) in enumerate(_KEYBOARD_ROWS)
    for layer in layers
    for column, key in enumerate(layer)
}
_ADJACENT_KEY_OFFSETS = {2, -2, 1 + 1j, 1 - 1j, -1 + 1j, -1 - 1j}

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DATE_PATTERN_BITS = {_YEAR: _YEAR_BITS} | {
    "[-./]?".join(fields): _YEAR_BITS + _DAY_BITS
    for year in (_YEAR, "[0-9]{2}")
    for fields in ((year, _MONTH, _DAY), (_DAY, _MONTH, year), (_MONTH, _DAY, year))
}


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


def total_bits(segments: Sequence[Segment]) -> float:
    return sum(segment.bits + SEGMENT_BITS for segment in segments)


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, given the character classes present in ``value``."""
    return log2(
        sum(size for pattern, size in _CHARACTER_CLASSES if re.search(pattern, value))
        or 1
    )


class GuessCostEstimator:
    """Estimate guess cost using ``words``, a non-empty word list in the order an attacker would try it."""

    def __init__(self, words: Sequence[str]):
        self._dictionary = ahocorasick.Automaton()
        for rank, word in enumerate(dict.fromkeys(words), start=1):
            self._dictionary.add_word(word, (word, rank))
        self._dictionary.make_automaton()

    def cheapest(self, value: str) -> list[Segment]:
        """Return the segmentation that minimizes ``total_bits``, in time and space linear in ``len(value)``."""
        bits_per_char = brute_force_bits(value)
        matches = self.patterns(value)
        match = next(matches, None)
        prefix_costs, backpointers = [0.0], [None]
        brute_force_start, brute_force_cost = 0, inf
        for end in range(1, len(value) + 1):
            # Either extend the current brute-force segment or start a new one after the best shorter prefix.
            if prefix_costs[-1] < brute_force_cost:
                brute_force_start = end - 1
                brute_force_cost = prefix_costs[-1]
            brute_force_cost += bits_per_char
            best = Segment(
                "brute_force",
                brute_force_start,
                end,
                (end - brute_force_start) * bits_per_char,
            )
            while match and match.end == end:
                if (
                    prefix_costs[match.start] + match.bits
                    < prefix_costs[best.start] + best.bits
                ):
                    best = match
                match = next(matches, None)
            prefix_costs.append(prefix_costs[best.start] + best.bits + SEGMENT_BITS)
            backpointers.append(best)

        segments, segment = [], backpointers[-1]
        while segment:
            segments.append(segment)
            segment = backpointers[segment.start]
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Return all pattern matches in ``value``, ordered by end position."""
        lowercased = value.translate(_LOWERCASE_TABLE)
        return heapq.merge(
            self._words(value, lowercased),
            self._words(value, lowercased.translate(_LEET_TABLE)),
            _match_keyboard_walks(value),
            *[
                _match_dates(value, pattern, bits)
                for pattern, bits in _DATE_PATTERN_BITS.items()
            ],
            *[
                self._repeats(value, unit_length)
                for unit_length in range(
                    1, min(_MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1
                )
            ],
            key=attrgetter("end"),
        )

    def _words(self, value: str, normalized_value: str) -> Iterator[Segment]:
        """Yield dictionary matches, scored as log2(rank) plus one bit per uppercase letter or leet substitution."""
        for last_index, (word, rank) in self._dictionary.iter(normalized_value):
            start, end = last_index + 1 - len(word), last_index + 1
            substitutions = sum(
                actual != expected for actual, expected in zip(value[start:end], word)
            )
            yield Segment("word", start, end, log2(rank) + substitutions)

    def _repeats(self, value: str, unit_length: int) -> Iterator[Segment]:
        """Yield repeat matches, scored as the cost of the repeated unit plus log2 of the repeat count."""
        for match in re.finditer(rf"(.{{{unit_length}}})\1++", value):
            yield Segment(
                "repeat",
                *match.span(),
                total_bits(self.cheapest(match[1])) + log2(len(match[0]) / unit_length),
            )


def _match_dates(value: str, pattern: str, bits: float) -> Iterator[Segment]:
    for match in re.finditer(f"(?=({pattern}))", value):
        yield Segment("date", *match.span(1), bits)


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield walks of three or more adjacent keys, scored by starting key, length and each direction taken."""
    steps: list[complex] = []
    for end in range(2, len(value) + 1):
        step = _KEY_POSITIONS.get(value[end - 1], inf) - _KEY_POSITIONS.get(
            value[end - 2], inf
        )
        steps = (
            [step, *steps[: _MAX_KEYBOARD_WALK_LENGTH - 2]]
            if step in _ADJACENT_KEY_OFFSETS
            else []
        )
        n_directions = 1
        for lookback in range(1, len(steps)):
            n_directions += steps[lookback] != steps[lookback - 1]
            n_keys = lookback + 2
            yield Segment(
                "walk",
                end - n_keys,
                end,
                log2(len(_KEY_POSITIONS) * n_keys)
                + n_directions * log2(len(_ADJACENT_KEY_OFFSETS)),
            )
