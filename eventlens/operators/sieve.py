"""A Bloom filter for dropping non-matching rows before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import unique_column_name
from eventlens.storage import Location, materialize

_NUM_WORDS = 2**20


class BloomFilter:
    """A single-hash Bloom filter, stored as a table of at most 2**20 64-bit words.

    That bound holds for any number of keys, so the table can always be broadcast. There are no
    false negatives. False positives increase as the bitmap fills, which adds work but does not
    affect results, because callers follow up with an exact join or grouping. Keys are hashed, so
    they must have the same type on the build and probe sides.
    """

    def __init__(
        self, rows: DataFrame, key: Column, location: Location | None = None
    ) -> None:
        """Pass ``location`` to materialize the bitmap if it is reused or outlives ``rows``."""
        word_index, bit_mask = _bit_address(key)
        words_df = rows.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
        self._words = materialize(words_df, location) if location else words_df

    def flag(self, rows: DataFrame, key: Column, flag_col: str) -> DataFrame:
        """Add the boolean column ``flag_col``, which is false only if ``key`` is not in the set."""
        word_index, bit_mask = _bit_address(key)
        index_col = unique_column_name(rows, "sieve_word")
        bits_col = unique_column_name(rows, "sieve_bits")
        joined_df = rows.join(
            F.broadcast(self._words.toDF(index_col, bits_col)),
            word_index == F.col(index_col),
            "left",
        )
        might_contain = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(bit_mask) != 0
        return joined_df.withColumn(flag_col, might_contain).drop(index_col, bits_col)

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Return the rows whose key may be in the set, and those whose key is definitely not."""
        flag_col = unique_column_name(rows, "passes")
        flagged_df = self.flag(rows, key, flag_col)
        return flagged_df.where(F.col(flag_col)).drop(flag_col), flagged_df.where(
            ~F.col(flag_col)
        ).drop(flag_col)

    def keep(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self.split(rows, key)[0]


def _bit_address(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return F.pmod(F.shiftright(key_hash, 6), F.lit(_NUM_WORDS)), bit_mask
