"""Join a large DataFrame to a lookup table when the join keys are skewed."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.sources.scratch import materialize

# Settings that make adaptive query execution (AQE) split every skewed partition of a join.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark would otherwise record average block sizes, which hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
}

# Approximate in-memory to compressed size ratio. Spark's broadcast check uses compressed sizes.
_DECOMPRESSION_RATIO = 12

# A key is hot if its rows exceed 1 / _PARTS_PER_PARTITION of an average shuffle partition.
_PARTS_PER_PARTITION = 4

# Salts hash to arbitrary partitions, so many small salt buckets are needed to balance the load.
_SALTS_PER_PART = 16


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a skew-safe ``df.join(lookup, key, how)`` for inner, left, semi and anti joins.

    Uses the cheapest applicable strategy:

    1. If ``lookup`` is within the broadcast threshold, ``df`` is not shuffled at all. If ``df`` is
       within the threshold, none of its keys can overload a task.
    2. A somewhat larger ``lookup`` is materialized and measured. It is broadcast if it takes no
       more memory than a compressed table at the threshold would: 120 MB by default.
    3. If the session uses ``SKEW_JOIN_SETTINGS``, AQE splits the skewed partitions at runtime.
    4. Otherwise, an extra pass over ``df`` finds the hot keys, which are then salted.
    """
    threshold = _broadcast_threshold(df.sparkSession)
    lookup_bytes = estimated_bytes(lookup)
    if lookup_bytes <= threshold or (df_bytes := estimated_bytes(df)) <= threshold:
        return df.join(lookup, key, how)
    memory_limit = _DECOMPRESSION_RATIO * threshold
    if lookup_bytes <= min(memory_limit, df_bytes):
        lookup = materialize(lookup)
        if _measured_bytes(lookup) <= memory_limit:
            return df.join(F.broadcast(lookup), key, how)
        # Force a sort-merge join, as small compressed files could mislead Spark into a broadcast.
        lookup = lookup.hint("merge")
    conf = df.sparkSession.conf
    if all(conf.get(name, None) == value for name, value in SKEW_JOIN_SETTINGS.items()):
        return df.join(prepare_for_skew_join(lookup), key, how)
    return _salted_join(df, lookup, key, how)


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance a lookup table so that AQE can split skewed partitions on the other join side.

    AQE does that only if both sides are shuffled for the join itself. A table already grouped by
    the join key would skip that shuffle, so the hint discards its existing partitioning.
    """
    return lookup.hint("rebalance")


def reusable(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table for reuse, unless it is so small that recomputing is cheaper."""
    is_small = estimated_bytes(lookup) <= _broadcast_threshold(lookup.sparkSession)
    return lookup if is_small else materialize(lookup)


def _broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measured_bytes(df: DataFrame) -> int:
    """Measure the size of all rows as JSON, with field names approximating hash table overhead."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def _salted_join(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join with hot keys salted in proportion to row count, replicating only their lookup rows.

    The salt is a hash of the row and its partition ID. This also spreads exact duplicates and,
    unlike a random salt, is deterministic across task retries.
    """
    num_salts = _salts_per_key(df, key)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def _salts_per_key(df: DataFrame, key: str) -> Column:
    """Return the number of salt buckets for each key: 1, or a power of two for a hot key."""
    max_hot_keys = _PARTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = df.select(F.xxhash64(key).alias("key_hash")).rollup("key_hash").count()
    # Take every key that could be hot, plus the grand total, which has a null hash and sorts first.
    top_counts = counts.orderBy(F.desc("count"), "key_hash").take(max_hot_keys + 1)
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in top_counts[1:]:
        load = max_hot_keys * count / top_counts[0]["count"]
        if load > 1:
            hashes_by_salt_count[
                _SALTS_PER_PART * 2 ** math.ceil(math.log2(load))
            ].append(key_hash)
    num_salts = F.lit(1)
    for salt_count, hashes in hashes_by_salt_count.items():
        num_salts = F.when(F.xxhash64(key).isin(hashes), salt_count).otherwise(
            num_salts
        )
    return num_salts
