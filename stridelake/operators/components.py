"""Find connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in component size, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.skew import lookup_join
from stridelake.sources.scratch import materialize, get_scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    endpoints = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    with get_scratch_folder(edges.sparkSession).temporary_folder(
        "components"
    ) as folder:
        edges = materialize(
            oriented_edges.filter(F.col("node") != F.col("root")).distinct(), folder
        )
        while not _has_converged(edges):
            edges = materialize(
                _small_star(materialize(_large_star(edges), folder)), folder
            )
        return materialize(edges)


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges, min_neighbours, "root", "left")
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = lookup_join(edges, _smallest_neighbours(edges), "node")
    return joined_df.select(
        new_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()
