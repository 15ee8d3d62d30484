"""Partition candidate groups into bounded-size blocks without enumerating candidate pairs.

Documents that share a blocking key (``node``) are candidates. Each document belongs to one block,
and each candidate pair is compared in the single task that handles that pair of blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.tasks import store
from stridelake.operators.skew import lookup_join

# Fixed weight added to each document's word count, to bound both documents and words per block.
_DOC_WEIGHT = 1000


def assign_blocking_keys(nodes: DataFrame) -> DataFrame:
    """Return the shared ``nodes`` and group key (``home``) of each ``doc`` that has candidates.

    The key is the minimum hash over the document's candidates, so most groups have a single key.
    """
    min_hash = F.when(F.count("*") > 1, F.min(F.xxhash64("doc")))
    shared_nodes = lookup_join(
        nodes, nodes.groupBy("node").agg(min_hash.alias("first")).dropna(), "node"
    )
    group_key = F.min("first").alias("home")
    node_list = F.collect_list("node").alias("nodes")
    return shared_nodes.groupBy("doc").agg(group_key, node_list)


def assign_blocks(keyed_docs: DataFrame, block_weight: int) -> DataFrame:
    """Hash each ``home`` group into blocks by weight, and list each block's ``members`` by node."""
    num_blocks = F.ceil(F.sum(F.col("n_words") + _DOC_WEIGHT) / block_weight)
    with_block_counts = lookup_join(
        keyed_docs, keyed_docs.groupBy("home").agg(num_blocks.alias("rooms")), "home"
    )
    return store(
        with_block_counts.withColumn(
            "block", F.xxhash64("home", F.pmod(F.xxhash64("doc"), "rooms"))
        )
        .withColumn("node", F.explode("nodes"))
        .groupBy("node", "home", "block")
        .agg(F.collect_list(F.struct("doc", "copies")).alias("members"))
    )


def find_candidate_blocks(node_blocks: DataFrame, is_prunable: Column) -> DataFrame:
    """Return each document's ``block`` and the blocks that contain its candidates (``others``).

    A node does not pair two different blocks if both satisfy ``is_prunable`` for that node.
    """

    def pair_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = lookup_join(
            left, right.select("node", F.col("block").alias("other")), "node"
        )
        return joined.filter(F.col("block") != F.col("other")).select(
            "block", "other", "members"
        )

    prunable = node_blocks.filter(is_prunable)
    required = node_blocks.filter(~is_prunable)
    self_pairs = node_blocks.filter(F.size("members") > 1).select(
        "block", "block", "members"
    )
    block_pairs = (
        pair_blocks(required, node_blocks)
        .union(pair_blocks(prunable, required))
        .union(self_pairs)
    )
    return (
        block_pairs.groupBy("block", "other")
        .agg(F.array_distinct(F.flatten(F.collect_set("members"))).alias("members"))
        .select("block", "other", F.inline("members"))
        .groupBy("doc", "copies", "block")
        .agg(F.collect_list("other").alias("others"))
    )
