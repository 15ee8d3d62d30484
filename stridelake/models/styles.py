"""Cluster users into movement styles with k-means on per-axis acceleration standard deviations.

Clusters are initialized as equal-sized quantiles of the vertical standard deviation, and an
iteration is accepted only if it lowers the sum of squared distances. The result is therefore
deterministic and never worse than the quantile split. MLlib's k-means uses random initialization
and guarantees neither.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stridelake.functions.measures import AXES, is_body_motion
from stridelake.operators.alignment import prepare_phone_readings
from stridelake.plans.zones import consenting_people
from stridelake.sources.scratch import materialize

STDDEV_COLUMNS = tuple(f"spread_{axis}" for axis in AXES)

# Stop iterating once at most this fraction of users would be reassigned to another cluster.
_CONVERGENCE_FRACTION = 0.005


def compute_axis_stddevs(
    phone_readings: DataFrame, customers: DataFrame, min_readings: int = 20
) -> DataFrame:
    """Compute each consenting user's standard deviation per axis, excluding phone impacts."""
    stddevs = (
        F.stddev_pop(axis).alias(name) for axis, name in zip(AXES, STDDEV_COLUMNS)
    )
    return (
        prepare_phone_readings(phone_readings)
        .filter(is_body_motion())
        .groupBy("user_email")
        .agg(*stddevs, F.count("*").alias("readings"))
        .filter(F.col("readings") >= min_readings)
        .drop("readings")
        .join(consenting_people(customers), "user_email", "semi")
    )


def cluster_movement_styles(features: DataFrame, k: int = 3) -> DataFrame:
    """Add ``cluster_no`` to the output of ``compute_axis_stddevs``.

    Clusters are numbered from 1 in ascending order of mean vertical standard deviation.
    """
    position_cols = {
        "part": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    users = materialize(
        materialize(features)
        .orderBy("spread_z", "user_email")
        .withColumns(position_cols)
    )
    label = _distributed_ntile(users, k)
    clusters = _summarize_clusters(users, label, before=label)
    while clusters:
        new_label = _nearest_centroid(_update_centroids(users, clusters, k))["style"]
        new_clusters = _summarize_clusters(users, new_label, before=label)
        is_stable = _total(new_clusters, "moved") <= _CONVERGENCE_FRACTION * _total(
            clusters, "people"
        )
        converged = is_stable and len(new_clusters) <= len(clusters)
        if converged or _total(new_clusters, "cost") >= _total(clusters, "cost"):
            break
        label, clusters = new_label, new_clusters
    sorted_labels = [
        F.lit(cluster.style)
        for cluster in sorted(clusters, key=lambda c: (c.spread_z, c.style))
    ]
    cluster_no = F.array_position(
        F.array(*sorted_labels).cast("array<int>"), label
    ).cast("int")
    return users.select(*features.columns, cluster_no.alias("cluster_no"))


def _distributed_ntile(users: DataFrame, num_tiles: int) -> Column:
    """Compute a zero-based ``ntile`` without a single-partition window.

    Relies on ``position`` being consecutive within each sorted partition.
    """
    partitions = (
        users.groupBy("part")
        .agg(F.min("position"), F.count("*"))
        .orderBy("part")
        .collect()
    )
    tile_size, remainder = divmod(sum(count for _, _, count in partitions), num_tiles)
    boundary_ranks = [i * tile_size + min(i, remainder) for i in range(1, num_tiles)]
    tile, offset = F.lit(0), 0
    for _, start, count in partitions:
        for rank in boundary_ranks:
            if offset <= rank < offset + count:
                tile += (F.col("position") >= start + rank - offset).cast("int")
        offset += count
    return tile


def _summarize_clusters(users: DataFrame, label: Column, before: Column) -> list[Row]:
    """Collect each cluster's centroid, size, reassigned user count and sum of squared distances."""
    variance = sum(map(F.var_pop, STDDEV_COLUMNS))
    summary = users.groupBy(label.alias("style")).agg(
        *(F.avg(name).alias(name) for name in STDDEV_COLUMNS),
        F.count("*").alias("people"),
        F.count_if(label != before).alias("moved"),
        (variance * F.count("*")).alias("cost"),
    )
    return summary.collect()


def _update_centroids(users: DataFrame, clusters: list[Row], k: int) -> dict[int, Row]:
    """Return the cluster means, reseeding empty clusters at the user farthest from any centroid."""
    centroids = {cluster.style: cluster for cluster in clusters}
    for empty_label in sorted(set(range(k)) - centroids.keys()):
        farthest = F.max(
            F.struct(_nearest_centroid(centroids)["distance"], *STDDEV_COLUMNS)
        )
        (centroids[empty_label],) = users.agg(farthest).first()
    return centroids


def _nearest_centroid(centroids: dict[int, Row]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``style`` label."""

    def build_candidate(label: int, centroid: Row) -> Column:
        distance = sum((F.col(name) - centroid[name]) ** 2 for name in STDDEV_COLUMNS)
        return F.struct(distance.alias("distance"), F.lit(label).alias("style"))

    return F.array_min(F.array(*(build_candidate(*item) for item in centroids.items())))


def _total(clusters: list[Row], column: str) -> float:
    return sum(cluster[column] for cluster in clusters)
