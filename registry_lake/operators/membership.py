"""A blocked Bloom filter of stored ids, kept as a table so it need not fit on one machine.

Each id hashes to one block of four 64-bit words and sets two bits in each word. Building the
filter is an aggregation by block, and probing it is a join on block. With 16 ids per block it
takes about 2.3 bytes per id and has a false positive rate of about 1 in 500.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from registry_lake.functions.columns import coalesce_false

IDS_PER_BLOCK = 16

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")

# `blocks` is the same in every row; it lets a reader compute an id's block from the filter alone.
BLOOM_FILTER_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("blocks", "block", *_WORD_COLUMNS)]
)


def build_bloom_filter(ids: DataFrame) -> DataFrame:
    """Build a Bloom filter from the ``partida`` column, which may contain duplicates."""
    approx_count = ids.agg(F.approx_count_distinct("partida")).first()[0]
    num_blocks = approx_count // IDS_PER_BLOCK + 1
    return (
        ids.groupBy(_block(num_blocks).alias("block"))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in _bit_masks().items()))
        .select(F.lit(num_blocks).cast("long").alias("blocks"), "*")
        .sortWithinPartitions("block")
    )


def with_maybe_stored(ids: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_stored``, which is false only if the ``partida`` is definitely not stored."""
    first_row = bloom_filter.select("blocks").first()
    with_block = ids.withColumn("block", _block(first_row.blocks if first_row else 1))
    all_bits_set = F.least(
        *(F.col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks().items())
    )
    joined = with_block.join(bloom_filter, "block", "left")
    return joined.select(
        *ids.columns, coalesce_false(all_bits_set).alias("maybe_stored")
    )


def _block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("partida"), F.lit(num_blocks))


def _bit_masks() -> dict[str, Column]:
    def hash_to_bit(seed: int) -> Column:
        position = F.pmod(F.xxhash64("partida", F.lit(seed)), F.lit(64)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: hash_to_bit(2 * i).bitwiseOR(hash_to_bit(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
