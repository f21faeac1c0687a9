"""Bloom filtering to drop rows with no matching join key before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

_KEYS_PER_WORD, _BITS_PER_KEY = 4, 3
# Caps the broadcast size: 16 MB of bits, or about 80 MB as a hash table.
MOST_WORDS = 1 << 21


def bloom_filter_rows(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in ``wanted``, with a false positive rate of about 1%.

    ``wanted`` should be materialized. Its keys are broadcast as a blocked Bloom filter, a table of
    64-bit words. Beyond eight million keys the filter stops growing and the false positive rate
    rises, but there are never false negatives.
    """
    required_words = max(wanted.count() // _KEYS_PER_WORD, 1)
    num_words = min(1 << required_words.bit_length(), MOST_WORDS)
    key_hash = xxhash64(key)

    def bit_mask(i: int) -> Column:
        position = shiftright(key_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    word_index = key_hash.bitwiseAND(num_words - 1)
    mask = bit_mask(0)
    for i in range(1, _BITS_PER_KEY):
        mask = mask.bitwiseOR(bit_mask(i))
    bloom = wanted.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom), might_contain, "left_semi")
