"""Deterministic pseudorandom values derived from row keys.

``rand(seed)`` depends on partitioning, so a retried task could generate different values. Hashing the seed,
a salt that identifies the use case and the row's key gives each row the same value on every run.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unit_interval(seed: int, salt: str, key_cols: tuple[str, ...]) -> str:
    bits = (
        f"shiftrightunsigned(xxhash64({seed:d}L, '{salt}', {', '.join(key_cols)}), 12)"
    )
    return f"(({bits} + 0.5D) / {2**52}D)"


def uniform_fraction(seed: int, salt: str, *key_cols: str) -> Column:
    """Return a uniformly distributed value between 0 and 1, exclusive."""
    return F.expr(_unit_interval(seed, salt, key_cols))


def uniform_integer(
    low: str, high: str, seed: int, salt: str, *key_cols: str
) -> Column:
    """Return a uniformly distributed integer from ``low`` to ``high``, inclusive."""
    return F.expr(
        f"int({low} + floor({_unit_interval(seed, salt, key_cols)} * ({high} - {low} + 1)))"
    )


def standard_normal(seed: int, salt: str, *key_cols: str) -> Column:
    """Return a normally distributed value with mean 0 and standard deviation 1 (Box and Muller, 1958)."""
    radius = _unit_interval(seed, f"{salt} radius", key_cols)
    angle = _unit_interval(seed, f"{salt} angle", key_cols)
    return F.expr(f"sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle})")
