"""A DataFrame-backed blocked Bloom filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters", 2007).

Each value maps to a single 512-bit block and sets one bit in each of its eight words. Building the filter is therefore
an aggregation by block, and a membership test is a single block lookup.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from lintel.sources.scratch import coalesce_small_output, stage

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A sparse Bloom filter: ``blocks`` is the total block count and ``table`` has one row per non-empty block."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        column: str,
        bits_per_value: int = 12,
        max_blocks: int = 1 << 20,
    ) -> BlockedBloomFilter:
        """Build a filter from the values of ``column``. At 12 bits per value, the false positive rate is about 0.5%.

        The filter is broadcast, so its size is capped at ``max_blocks`` (by default 64 MiB, enough for 45 million
        values). Exceeding that capacity only increases the false positive rate.
        """
        num_blocks = min(df.count() * bits_per_value // _BLOCK_BITS + 1, max_blocks)
        words = array(*(bit_or(mask) for mask in _bit_masks(col(column)))).alias(
            "_words"
        )
        blocks_df = df.groupBy(_block(col(column), num_blocks).alias("_block")).agg(
            words
        )
        return cls(stage(coalesce_small_output(blocks_df)), num_blocks)

    def probe(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add ``output_col`` without a shuffle. It is false if ``column`` is null or definitely not in the filter."""
        value = col(column)
        joined_df = df.join(
            broadcast(self.table), _block(value, self.blocks) == col("_block"), "left"
        )
        all_set = reduce(
            and_,
            (
                col("_words")[i].bitwiseAND(mask) != 0
                for i, mask in enumerate(_bit_masks(value))
            ),
        )
        return joined_df.withColumn(
            output_col, value.isNotNull() & isnotnull("_block") & all_set
        ).drop(*self.table.columns)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``column`` may be in the materialized ``lookup_df`` and rows that need no join."""
    probed_df = BlockedBloomFilter.of(lookup_df, column).probe(df, column, "_possible")
    return probed_df.filter("_possible").drop("_possible"), probed_df.filter(
        "NOT _possible"
    ).drop("_possible")


def _block(value: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(value), lit(num_blocks))


def _bit_masks(value: Column) -> list[Column]:
    """Return a single-bit mask for each word, taking each bit position from six bits of a second hash."""
    positions = (
        shiftrightunsigned(xxhash64(lit(1), value), 6 * i).bitwiseAND(63)
        for i in range(_WORDS_PER_BLOCK)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
        for position in positions
    ]
