"""Hyperbolic time decay in exact integer arithmetic."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

# Scale limits that keep tick sums over tens of billions of events per key within BIGINT and DECIMAL(38), respectively.
_MAX_LONG_SCALE, _MAX_SCALE = 2**28, 10**27


@dataclass(frozen=True)
class Decay:
    """Time decay that weights events aged 1 to ``days`` by ``1 / (1 + coefficient * age)``.

    Floating-point sums are order-dependent, so they would break exact ties and shift features across split thresholds
    between runs. Weights are therefore summed as integer *ticks* (units of ``1 / scale``) and divided once.
    Raises ``ValueError`` if the weights' common denominator is too large for exact summation.
    """

    days: int = 10
    coefficient: float = 1

    def __post_init__(self) -> None:
        if self.days < 1 or self.coefficient < 0:
            raise ValueError(
                f"a decay needs at least one day and no negative coefficient: {self}"
            )
        if self.scale > _MAX_SCALE:
            raise ValueError(
                f"{self} cannot be summed exactly; take fewer days or a rounder coefficient"
            )

    @cached_property
    def _weights(self) -> list[Fraction]:
        return [
            1 / (1 + Fraction(str(self.coefficient)) * age)
            for age in range(1, self.days + 1)
        ]

    @cached_property
    def scale(self) -> int:
        return math.lcm(*(weight.denominator for weight in self._weights))

    def ticks(self, age: str) -> str:
        """Return an expression for an event's weight in ticks at the given age, or null outside the window."""
        suffix = "L" if self.scale <= _MAX_LONG_SCALE else "BD"
        return f"get(array({', '.join(f'{weight * self.scale}{suffix}' for weight in self._weights)}), {age} - 1)"

    def weight(self, ticks: str) -> str:
        """Convert a sum of ticks back to a sum of weights."""
        return f"({ticks} / {self.scale}D)"


TEN_DAYS = Decay(days=10, coefficient=1)
STEEP_FIVE_DAYS = Decay(days=5, coefficient=2)
