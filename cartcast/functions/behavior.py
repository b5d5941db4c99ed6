"""The four behaviour types and SQL expressions for profile features based on their counts."""

from collections.abc import Mapping
from itertools import combinations

VIEW, FAV, CART, BUY = 1, 2, 3, 4
BEHAVIORS = {"view": VIEW, "fav": FAV, "cart": CART, "buy": BUY}

# Each conversion rate as (numerator, denominator), and the sums that are also reported as a share of the total.
CONVERSIONS = {
    "conv1": ("buy", "view"),
    "conv2": ("fav_cart", "view"),
    "conv3": ("buy", "fav_cart"),
}
SHARES = ("view", "fav", "cart", "fav_cart", "buy")


def behavior_sums(counts: Mapping[str, str]) -> dict[str, str]:
    """Return expressions for the four behaviour counts, their pairwise sums and their total."""
    sums = {name: counts[name] for name in BEHAVIORS}
    sums |= {
        f"{a}_{b}": f"({counts[a]} + {counts[b]})"
        for a, b in combinations(BEHAVIORS, 2)
    }
    sums["total"] = f"({' + '.join(counts[name] for name in BEHAVIORS)})"
    return sums


def rate(numerator: str, denominator: str, zero_fill: bool = False) -> str:
    """Return a ratio that is never NaN or infinite: x/0 is 1 for x > 0, and 0/0 is null (0 with ``zero_fill``)."""
    fallback = f"sign({numerator})" if zero_fill else f"if({numerator} > 0, 1D, NULL)"
    return f"if({denominator} = 0, {fallback}, double({numerator}) / {denominator})"


def conversion_rates(
    sums: Mapping[str, str], zero_fill: bool = False
) -> dict[str, str]:
    """Return expressions for the conversion rates between funnel stages. Rates are not capped at 1."""
    return {
        name: rate(sums[num], sums[denom], zero_fill)
        for name, (num, denom) in CONVERSIONS.items()
    }


def behavior_shares(sums: Mapping[str, str], zero_fill: bool = False) -> dict[str, str]:
    """Return expressions for each behaviour's share of total activity."""
    return {
        f"{name}_share": rate(sums[name], sums["total"], zero_fill) for name in SHARES
    }
