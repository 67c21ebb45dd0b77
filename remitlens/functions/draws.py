"""Deterministic pseudorandom values.

Each value is a hash of the seed, a salt and the row key. Unlike ``rand()``, it does not depend on
partitioning or row order, so a retried task produces the same values.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_UNIFORM_RESOLUTION = 2**53


@dataclass(frozen=True)
class KeyedRandom:
    """Random generator with independent draws for each value of the ``key`` column and each ``salt``."""

    seed: int = DEFAULT_SEED
    key: str = "claim_id"

    def bits(self, salt: str, *extra_cols: str) -> Column:
        """Return 64 random bits, including ``extra_cols`` in the hash."""
        return F.xxhash64(F.lit(f"{self.seed}/{salt}"), *extra_cols, self.key)

    def below(self, salt: str, bound: Column | int) -> Column:
        """Return a random integer in ``[0, bound)``, or null if ``bound`` is 0."""
        return F.pmod(self.bits(salt), F.nullif(F.lit(bound), F.lit(0)))

    def between(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return self.below(salt, high - low + 1) + low

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.below(salt, _UNIFORM_RESOLUTION) < int(
            probability * _UNIFORM_RESOLUTION
        )

    def one_of(self, salt: str, choices: Column) -> Column:
        """Return a random element of the ``choices`` array, or null if it is empty."""
        return F.get(choices, self.below(salt, F.array_size(choices)).cast("int"))
