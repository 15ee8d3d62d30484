"""A size-bounded Bloom filter that prunes non-matching rows before a shuffle join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.documents import unique_column_name

# Maximum filter size in 64-bit words, regardless of the key count.
_MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3

# Above this many keys per word, most non-matching rows would be false positives.
_SATURATED = 32


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` on ``key`` into possible matches and definite non-matches against ``keys_df``.

    The false positive rate is about 0.5% and rises beyond eight million keys. Beyond 67 million,
    the filter is skipped and every row is a possible match. ``keys_df`` has a single column and is
    read twice, so it should be materialized.
    """
    num_keys = keys_df.count()
    if num_keys > _SATURATED * _MAX_WORDS:
        return df, df.limit(0)
    num_words = min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")

    def word_index(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(num_words))

    def bitmask(value: Column) -> Column:
        # A 64-bit shift uses only the low six bits of the shift amount.
        shifts = (F.shiftright(F.hash(value), 6 * n) for n in range(_BITS_PER_KEY))
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        )
        return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)

    build_key = keys_df[0]
    bloom_df = keys_df.groupBy(word_index(build_key).alias(word_col)).agg(
        F.bit_or(bitmask(build_key)).alias(bits_col)
    )
    joined_df = df.join(
        F.broadcast(bloom_df), word_index(key) == F.col(word_col), "left"
    )
    may_match = bitmask(key).bitwiseAND(F.bitwise_not(bits_col)).eqNullSafe(0)
    return joined_df.filter(may_match).drop(word_col, bits_col), joined_df.filter(
        ~may_match
    ).drop(word_col, bits_col)
