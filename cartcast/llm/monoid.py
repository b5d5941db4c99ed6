"""Polynomial fingerprints that can be concatenated and split without access to the underlying sequences.

The sequence ``t[0], t[1], ...`` has the fingerprint ``sum(hash(t[i]) * r**i)`` modulo a prime. Paired with their
lengths, fingerprints form a monoid: the fingerprint of a concatenation can be computed from those of its parts. Since
the integers modulo a prime form a field, a known prefix can also be removed. Using several independent 31-bit lanes
keeps every product within a 64-bit integer.
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    getbit,
    lit,
    lpad,
    pmod,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cartcast.llm.columns import let


@dataclass(frozen=True)
class Polynomial:
    """Fingerprint arithmetic for a given seed. A fingerprint is an array column with one residue per lane."""

    seed: int = 0
    lanes: int = 4
    prime: int = 2**31 - 1

    @property
    def empty(self) -> Column:
        return array_repeat(lit(0).cast("long"), self.lanes)

    def single(self, element: Column | str) -> Column:
        hashes = (
            xxhash64(lit(self.seed), lit(lane), element) for lane in range(self.lanes)
        )
        return array(*(pmod(value, lit(self.prime)) for value in hashes))

    def _times(self, left: Column, right: Column) -> Column:
        return zip_with(left, right, lambda a, b: a * b % self.prime)

    def _power(self, exponent: Column) -> Column:
        """Raise each lane's base to a signed integer exponent using square-and-multiply."""
        bases = random.Random(self.seed).choices(range(2, self.prime), k=self.lanes)
        base = when(
            exponent < 0, lit([pow(r, -1, self.prime) for r in bases])
        ).otherwise(lit(bases))

        def square_and_multiply(acc: Column, bit: Column) -> Column:
            return let(
                self._times(acc, acc),
                lambda square: when(bit, self._times(square, base)).otherwise(square),
            )

        bit_positions = sequence(F.length(F.bin(F.abs(exponent))) - 1, lit(0))
        bits = transform(
            bit_positions, lambda position: getbit(F.abs(exponent), position) == 1
        )
        return aggregate(
            bits, lit([1] * self.lanes).cast("array<long>"), square_and_multiply
        )

    def shifted(self, fingerprint: Column, offset: Column) -> Column:
        """Return a sequence's contribution to a fingerprint when it starts at ``offset``, which may be negative."""
        return self._times(fingerprint, self._power(offset.cast("long")))

    def summed(self, terms: Column, frame: WindowSpec) -> Column:
        """Sum the ``shifted`` terms over a window frame into a single fingerprint."""
        sums = (
            coalesce(F.sum(terms[lane]).over(frame), lit(0))
            for lane in range(self.lanes)
        )
        return array(*(total % self.prime for total in sums))

    def joined(self, prefix: Column, prefix_length: Column, suffix: Column) -> Column:
        return zip_with(
            prefix,
            self.shifted(suffix, prefix_length),
            lambda a, b: (a + b) % self.prime,
        )

    def after(self, whole: Column, prefix: Column, prefix_length: Column) -> Column:
        """Return the fingerprint of the suffix left after removing ``prefix`` from ``whole``."""
        return self.shifted(
            zip_with(whole, prefix, lambda a, b: pmod(a - b, lit(self.prime))),
            -prefix_length,
        )

    def key(self, fingerprint: Column, length: Column) -> Column:
        """Encode a fingerprint and its sequence length as a compact binary grouping or join key."""
        residues = array_join(
            transform(fingerprint, lambda residue: lpad(F.hex(residue), 8, "0")), ""
        )
        return concat(unhex(residues), unhex(F.hex(length)))
