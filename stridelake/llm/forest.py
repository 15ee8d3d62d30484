"""An LSH forest of MinHash prefix tries for finding near-duplicate candidates.

Each tree labels a text with its own sequence of MinHash values. Two texts with Jaccard similarity
``s`` share the first ``d`` values with probability ``s ** d``, so shorter prefixes give higher
recall but more false positives. See Bawa, Condie and Ganesan, "LSH Forest" (2005).

In each tree, a text starts at its leaf and shortens its prefix as long as it collides with only a
few other texts. If the resulting prefixes miss the target recall, it falls back to oversized nodes
until the target is met. A text whose label in one tree comes from boilerplate therefore skips that
oversized node, while a text with thousands of true near duplicates is paired with all of them.
Recall is computed for the worst case, where a match lies in exactly the nodes that were skipped.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.sieve import split_by_bloom_filter
from stridelake.llm.tasks import Columns, store
from stridelake.llm.words import GOLDEN_GAMMA, as_lists, mix
from stridelake.operators.skew import lookup_join

# A label is a hash of the shortest prefix used (stem) plus one suffix byte per deeper level (twig).
_SUBTREE_LEVELS = 4
_MAX_DEPTH = 12


@dataclass(frozen=True)
class LSHForest:
    """Pairs texts of similarity at least ``threshold`` with probability at least ``recall``.

    A node with more than ``crowd`` texts is oversized. A subtree with more than ``max_sorted``
    texts is too large to sort in one task, so all of its nodes are treated as oversized.
    """

    threshold: float = 0.8
    recall: float = 0.9995
    trees: int = 40
    crowd: int = 8
    max_sorted: int = 1000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        if self.recall_at(1) < self.recall:
            raise ValueError("this recall needs more trees")

    def recall_at(self, depth: int) -> float:
        """Return the recall at the threshold when all trees use prefixes of length ``depth``."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def safe_depth(self) -> int:
        """The maximum prefix length that meets the target recall."""
        return next(
            d for d in range(_MAX_DEPTH, 0, -1) if self.recall_at(d) >= self.recall
        )

    @property
    def stem_depth(self) -> int:
        """The minimum prefix length, which leaves a recall margin for skipping oversized nodes."""
        return max(self.safe_depth - 1, 1)

    @property
    def spare_trees(self) -> int:
        """The number of trees where a text may exceed ``stem_depth`` and still meet ``recall``."""
        match_prob = self.threshold**self.stem_depth
        recall = self.recall_at(self.safe_depth)
        for skipped in range(self.trees + 1):
            remaining = self.trees - skipped
            recall -= (
                math.comb(self.trees, skipped)
                * match_prob**skipped
                * (1 - match_prob) ** remaining
            )
            if recall < self.recall:
                break
        return max(skipped - 1, 0)

    def labels(self, shingles: np.ndarray, offsets: np.ndarray) -> Columns:
        """Compute each text's ``stems`` and ``twigs``: one per tree, or none without shingles."""
        has_shingles = np.diff(offsets) > 0
        starts = offsets[:-1][has_shingles]
        values = shingles.astype(np.uint32) | 1
        depth = self.stem_depth + _SUBTREE_LEVELS
        multipliers = mix(
            np.arange(1, depth * self.trees + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        permuted = np.empty_like(values)
        minhashes = np.empty((len(multipliers), len(starts)), np.uint64)
        for row, multiplier in zip(minhashes, multipliers.astype(np.uint32) | 1):
            row[:] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        levels = minhashes.reshape(depth, self.trees, len(starts))

        prefix_hashes = np.arange(self.trees, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        for level in levels[: self.stem_depth]:
            prefix_hashes = mix(prefix_hashes + level)
        suffixes = np.zeros_like(prefix_hashes)
        for level in levels[self.stem_depth :]:
            suffixes = (suffixes << np.uint64(8)) | (mix(level) >> np.uint64(56))
        bounds = np.append(0, np.cumsum(has_shingles)) * self.trees
        return {
            "stems": as_lists(bounds, prefix_hashes.T.ravel().view(np.int64)),
            "twigs": as_lists(bounds, suffixes.T.ravel().view(np.int64)),
        }

    def nodes(self, texts: DataFrame) -> DataFrame:
        """Assign labelled texts (doc, stems, twigs) to nodes in each tree, as (doc, node) rows.

        Texts that share a node are candidates. Trees in which a text has no collisions are omitted.
        """
        label = F.inline(F.arrays_zip("stems", "twigs")).alias("stem", "twig")
        leaves = texts.select("doc", label)
        shared_prefixes = store(
            leaves.groupBy("stem").agg(F.count("*").alias("texts")).filter("texts > 1")
        )
        candidates, _ = split_by_bloom_filter(
            leaves, F.col("stem"), shared_prefixes.select("stem")
        )
        paths = self._shorten(lookup_join(candidates, shared_prefixes, "stem"))

        paths_by_doc = paths.groupBy("doc").agg(
            F.count_if(~F.col("level").eqNullSafe(0)).alias("avoided"),
            F.collect_list(F.struct("stem", "twig", "level")).alias("paths"),
        )
        needs_fallback = F.col("avoided") > self.spare_trees
        fallback_level = F.lit(self.safe_depth - self.stem_depth)

        # A text that falls back also keeps its original node, to match other texts assigned there.
        def get_node_ids(path: Column) -> Column:
            levels = F.array_compact(
                F.array(path["level"], F.when(needs_fallback, fallback_level))
            )
            return F.transform(
                F.array_distinct(levels),
                lambda level: F.xxhash64(
                    path["stem"], level, _prefix(path["twig"], level)
                ),
            )

        nodes = F.flatten(F.transform("paths", get_node_ids))
        return paths_by_doc.select("doc", F.explode(nodes).alias("node"))

    def _shorten(self, leaves: DataFrame) -> DataFrame:
        """Add the subtree ``level`` of each leaf's shallowest non-oversized node, or null if none.

        In sorted order, a node is oversized if it holds two labels ``crowd`` positions apart.
        """
        is_sortable = F.col("texts") <= self.max_sorted
        trie_window = Window.partitionBy("stem", "apart").orderBy("twig", "doc")
        with_lookahead = leaves.withColumn(
            "apart", F.when(~is_sortable, F.xxhash64("doc"))
        ).withColumn("far", F.lead("twig", self.crowd).over(trie_window))
        shared_levels = sum(
            _prefix(F.col("twig"), F.lit(level))
            .eqNullSafe(_prefix(F.col("far"), F.lit(level)))
            .cast("int")
            for level in range(_SUBTREE_LEVELS + 1)
        )
        oversized_levels = F.max(shared_levels).over(
            trie_window.rowsBetween(-self.crowd, 0)
        )
        level = F.when(
            is_sortable & (F.col("level") <= _SUBTREE_LEVELS), F.col("level")
        )
        return with_lookahead.withColumn("level", oversized_levels).withColumn(
            "level", level
        )


def _prefix(subtree_path: Column, level: Column) -> Column:
    return F.call_function("shiftright", subtree_path, 8 * (_SUBTREE_LEVELS - level))
