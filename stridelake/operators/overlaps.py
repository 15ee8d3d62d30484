"""Set overlap join: find pairs of sets that share a minimum number of elements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.skew import lookup_join, prepare_for_skew_join
from stridelake.sources.scratch import materialize


def count_overlaps(
    left: DataFrame,
    right: DataFrame,
    element_col: str,
    min_overlap: int,
    hot_threshold: int = 8,
) -> DataFrame:
    """Return the exact ``overlap`` of left/right set pairs sharing ``min_overlap`` or more elements.

    Both inputs hold distinct rows of a set ID and an element. Joining directly on the element would
    pair all sets containing a hot element, such as the timestamp that clocks reset to. Prefix
    filtering avoids this: a qualifying pair still shares an element after any ``min_overlap - 1``
    are removed. Each left set therefore defers up to that many of its most frequent elements, if
    they occur in more than ``hot_threshold`` right sets. Candidate pairs come from the remaining
    elements, and deferred elements are checked only for pairs that could reach ``min_overlap``.
    """
    (left_id,) = left.drop(element_col).columns
    (right_id,) = right.drop(element_col).columns
    pair_cols = [left_id, right_id]
    right = right.filter(F.col(right_id).isNotNull())

    frequencies = right.groupBy(element_col).agg(F.count("*").alias("_crowd"))
    frequencies = materialize(frequencies.filter(F.col("_crowd") > hot_threshold))
    rank = F.row_number().over(
        Window.partitionBy(left_id).orderBy(F.desc("_crowd"), element_col)
    )
    # Spark applies the rank limit to each set before the shuffle.
    deferred_df = materialize(
        lookup_join(left, frequencies, element_col)
        .withColumn("_place", rank)
        .filter(F.col("_place") < min_overlap)
        .select(left_id, element_col)
    )

    prefix_df = left.join(deferred_df, [left_id, element_col], "anti")
    candidates = (
        prefix_df.join(right, element_col)
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("overlap"))
    )
    deferred_by_set = deferred_df.groupBy(left_id).agg(
        F.collect_list(element_col).alias("_reserve")
    )
    probe_df = (
        candidates.join(prepare_for_skew_join(deferred_by_set), left_id)
        .filter(F.col("overlap") + F.size("_reserve") >= min_overlap)
        .select(*pair_cols, F.explode("_reserve").alias(element_col))
    )
    deferred_matches = probe_df.join(right, [right_id, element_col], "semi")
    return (
        candidates.unionByName(
            deferred_matches.select(*pair_cols, F.lit(1).alias("overlap"))
        )
        .groupBy(*pair_cols)
        .agg(F.sum("overlap").alias("overlap"))
        .filter(F.col("overlap") >= min_overlap)
    )
