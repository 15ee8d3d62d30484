"""Sequence packing by hierarchical best-fit bin packing, to minimize the number of sequences.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are closed. Open bins are promoted to the next level as single items
and repacked with those of other groups, until one group remains. Packing uses only the lengths;
other columns are joined back at the end. See Ding et al., "Fewer Truncations Improve Language
Modeling" (2024).
"""

from bisect import bisect_left, insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.documents import unique_column_name
from stridelake.llm.tasks import Columns, map_groups, store

_PLACEMENTS = "item long, bin long, offset long, group long, open_fill long"


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    full_share: float = 0.99,
    group_items: int = 20_000,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Offsets are contiguous, and duplicate rows are placed separately. A row whose length is null,
    negative or over ``capacity`` gets nulls. Existing columns with either name are overwritten.

    A task holds about ``group_items`` lengths at every level, because each group promotes at most
    ``group_items // fan_in`` of its emptiest bins. These are the bins that can still be merged,
    since best fit leaves at most one bin per group half empty.
    """
    if fan_in < 2 or group_items < fan_in:
        raise ValueError("fan_in must be at least 2 and at most group_items")
    pieces = pieces.drop("sequence_id", "offset")
    item_col = unique_column_name(pieces, "item")
    indexed = store(pieces.withColumn(item_col, F.monotonically_increasing_id()))
    n_groups = max(-(-indexed.count() // group_items), 1)
    items = indexed.filter(F.col("length").between(0, capacity)).select(
        F.col(item_col).alias("item"),
        F.col("length").cast("long"),
        F.pmod(F.xxhash64(item_col), F.lit(n_groups)).alias("group"),
    )

    pack_group = partial(_pack_group, capacity, full_share, group_items // fan_in)
    levels = [store(map_groups(items, ["group"], pack_group, _PLACEMENTS))]
    while n_groups > 1:
        n_groups = -(-n_groups // fan_in)
        open_bins = levels[-1].filter(F.col("open_fill").isNotNull())
        items = open_bins.select(
            F.col("bin").alias("item"),
            F.col("open_fill").alias("length"),
            (F.col("group") % n_groups).alias("group"),
        )
        levels.append(store(map_groups(items, ["group"], pack_group, _PLACEMENTS)))

    placements = levels.pop()
    for level in reversed(levels):
        placements = _resolve_placements(level, placements)
    assignments = placements.select(
        F.col("item").alias(item_col), F.col("bin").alias("sequence_id"), "offset"
    )
    return indexed.join(assignments, item_col, "left").drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence: sequence_id, piece ``lengths`` and concatenated ``ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    lengths = F.col("pieces.length")
    return sequences.select("sequence_id", lengths.alias("lengths"), ids.alias("ids"))


def best_fit(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int], list[int]]:
    """Place each item in the fullest bin with room. Return item bins, item offsets and bin loads."""
    bins, offsets, loads = [], [], []
    bins_by_free_space: list[tuple[int, int]] = []
    for length in lengths:
        best_index = bisect_left(bins_by_free_space, (length, 0))
        if best_index < len(bins_by_free_space):
            _, bin_id = bins_by_free_space.pop(best_index)
        else:
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        insort(bins_by_free_space, (capacity - loads[bin_id], bin_id))
    return bins, offsets, loads


def _pack_group(
    capacity: int, full_share: float, most_open: int, items: pa.Table
) -> Columns:
    """Pack one group with best-fit decreasing.

    Each bin takes the id of its first item, whose row has ``open_fill`` set if the bin is promoted.
    """
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    bins, offsets, loads = map(
        np.array, best_fit(items["length"].to_numpy().tolist(), capacity)
    )
    _, first_rows = np.unique(bins, return_index=True)
    emptiest = np.argsort(loads, kind="stable")[:most_open]
    null_mask = np.ones(len(items), bool)
    null_mask[first_rows[emptiest[loads[emptiest] < full_share * capacity]]] = False
    return {
        "item": items["item"],
        "bin": items["item"].take(first_rows[bins]),
        "offset": offsets,
        "group": items["group"],
        "open_fill": pa.array(loads[bins], mask=null_mask),
    }


def _resolve_placements(level: DataFrame, parent_level: DataFrame) -> DataFrame:
    """Map a level's items to their final bins and offsets using the resolved parent level."""
    bin_mapping = parent_level.select("item", "bin", "offset").toDF(
        "bin", "target", "shift"
    )
    return level.join(bin_mapping, "bin", "left").select(
        "item",
        F.coalesce("target", "bin").alias("bin"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
