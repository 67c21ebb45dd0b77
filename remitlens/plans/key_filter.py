"""A Bloom filter implemented as a broadcast table, used to prune unmatched rows before a shuffle."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_KEY, _PROBES = 32, 4

# Each table row is a block of 64-bit words. The total size of the bit array is capped at 32 MB.
_BLOCK_WORDS, _MAX_BLOCKS = 16, 2**18


class KeyFilter:
    """A blocked Bloom filter with no false negatives. Equal keys get the same result, including nulls.

    The size is capped, so the false positive rate rises beyond a few tens of millions of keys. That affects
    performance but not correctness, provided that an exact join or aggregate follows.
    """

    def __init__(self, hashes: DataFrame, capacity: int, key: Sequence[str]):
        self._key = list(key)
        self._blocks = min(
            capacity * _BITS_PER_KEY // (64 * _BLOCK_WORDS) + 1, _MAX_BLOCKS
        )
        block, word, mask = self._place(F.col("_hash"))
        words = (
            F.expr(f"bit_or(if(_word = {index}, _bits, 0))")
            for index in range(_BLOCK_WORDS)
        )
        # Shuffle the hashes, not the blocks: otherwise every task would emit a nearly empty copy of each block.
        self._table = F.broadcast(
            hashes.select(
                block.alias("_block"),
                F.col("_hash").bitwiseAND(2**28 - 1).alias("_hash"),
            )
            .repartition("_block")
            .select("_block", word.alias("_word"), mask.alias("_bits"))
            .groupBy("_block")
            .agg(F.array(*words).alias("_words"))
        )

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "KeyFilter":
        """Build a filter from the keys of ``df``, which is read twice. Probed rows need the same key types."""
        return cls(
            df.select(F.xxhash64(*key).alias("_hash")).distinct(), df.count(), key
        )

    @classmethod
    def of_repeats(
        cls,
        df: DataFrame,
        key: Sequence[str],
        materialize_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "KeyFilter":
        """Build a filter from the duplicate keys of ``df``. Only key hashes are shuffled.

        If ``materialize_fn`` is given to store the duplicate hashes, ``df`` is read once across all jobs.
        """
        duplicates = (
            df.groupBy(F.xxhash64(*key).alias("_hash")).count().filter("count > 1")
        )
        if materialize_fn:
            hashes = materialize_fn(duplicates.select("_hash"))
            return cls(hashes, hashes.count(), key)
        # Even if every row has a duplicate, this capacity leaves eight bits per key.
        return cls(duplicates, df.count() // 8, key)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the set, plus any false positives."""
        return self._probe(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`passed` excludes. Their keys are definitely not in the set."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        block, word, mask = self._place(F.xxhash64(*self._key))
        return df.join(
            self._table,
            (block == F.col("_block"))
            & (F.get("_words", word).bitwiseAND(mask) == mask),
            how,
        )

    def _place(self, key_hash: Column) -> tuple[Column, Column, Column]:
        """Derive the block index from the hash's upper 32 bits, and the word index and bitmask from its lowest 28."""

        def slice_hash(offset: int, modulus: int) -> Column:
            return (F.shiftrightunsigned(key_hash, offset) % modulus).cast("int")

        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), slice_hash(6 * n, 64))
            for n in range(_PROBES)
        )
        return (
            slice_hash(32, self._blocks),
            slice_hash(6 * _PROBES, _BLOCK_WORDS),
            reduce(lambda a, b: a.bitwiseOR(b), bits),
        )
