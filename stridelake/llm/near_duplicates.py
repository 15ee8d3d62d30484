"""Near-duplicate detection with a Jaccard similarity self-join on word shingles.

Documents with identical words are first deduplicated into one text. A MinHash ``LSHForest``
generates candidates among the distinct texts, which are then verified by an exact comparison of
their 64-bit shingle hashes.

Candidate pairs are never enumerated. Candidates are grouped into blocks of bounded size, and a task
compares a pair of blocks (a tile) by matrix multiplication. A text is shuffled once for each block
in which it has a candidate, which is usually only its own.

A text shorter than one shingle matches only its exact duplicates, and a text with no words matches
nothing. Duplicate rows count as exact duplicates. See the package docs for other edge cases.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm import blocks
from stridelake.llm.documents import (
    KEY_TYPE,
    join_as_struct,
    document_key,
    doc_id_from_key,
    select_keyed_text,
)
from stridelake.llm.forest import LSHForest
from stridelake.llm.sieve import split_by_bloom_filter
from stridelake.llm.tasks import (
    Columns,
    map_groups,
    map_texts,
    store,
    materialize_and_clean_up,
)
from stridelake.llm.words import Texts, shingles
from stridelake.operators.components import connected_components
from stridelake.operators.skew import lookup_join

# Maximum number of cells of the text-by-shingle matrix that a task holds in memory at once.
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardJoin:
    """Candidate index of a corpus, used to compute near-duplicate pairs and clusters."""

    docs: DataFrame
    rows: DataFrame
    texts: DataFrame
    homes: DataFrame
    threshold: float
    shingle_words: int
    block_weight: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        forest: LSHForest = LSHForest(),
        shingle_words: int = 5,
        block_weight: int = 400_000,
    ) -> "JaccardJoin":
        """Index all documents. ``block_weight`` limits how many words a task loads per block."""
        schema = f"""doc_id long, doc {KEY_TYPE}, digest binary, n_words long,
            stems array<long>, twigs array<long>"""
        signatures = store(
            map_texts(
                select_keyed_text(docs), partial(_sign, forest, shingle_words), schema
            )
        )
        signature_aggs = [
            F.first(name).alias(name) for name in ("n_words", "stems", "twigs")
        ]
        texts = store(
            signatures.filter(F.col("n_words") > 0)
            .groupBy("digest")
            .agg(
                F.min("doc").alias("doc"), F.count("*").alias("copies"), *signature_aggs
            )
        )
        blocking_keys = blocks.assign_blocking_keys(store(forest.nodes(texts)))
        blocking_keys = store(
            blocking_keys.join(texts.select("doc", "n_words", "copies"), "doc")
        )
        return cls(
            docs,
            signatures,
            texts,
            blocking_keys,
            forest.threshold,
            shingle_words,
            block_weight,
        )

    @cached_property
    def tiles(self) -> DataFrame:
        """The texts to compare for each block pair (``low``, ``high``)."""
        return self._tiles(
            blocks.assign_blocks(self.homes, self.block_weight), F.lit(False)
        )

    def pairs(self) -> DataFrame:
        """Return all near-duplicate pairs of distinct texts: doc_id, other_doc_id and jaccard.

        Each text is identified by its smallest id, the ``text_id`` in ``classes``. A cluster of
        near-duplicates produces many pairs; ``classes`` describes it without enumerating them.
        """
        schema = f"doc {KEY_TYPE}, other {KEY_TYPE}, jaccard double"
        list_edges = partial(_list_edges, self.threshold, self.shingle_words)
        return map_groups(self.tiles, ["low", "high"], list_edges, schema).select(
            doc_id_from_key(F.col("doc")).alias("doc_id"),
            doc_id_from_key(F.col("other")).alias("other_doc_id"),
            "jaccard",
        )

    def classes(self) -> DataFrame:
        """Assign each input row to a cluster, returning doc_id, class_id, n_links and text_id.

        ``class_id`` is the smallest id in the connected component, and ``text_id`` the smallest id
        with identical words. ``n_links`` counts the other rows that meet the similarity threshold,
        including exact duplicates.
        """
        return self._classified(self._links(self.tiles)).select(
            "doc_id",
            doc_id_from_key(F.col("root")).alias("class_id"),
            "n_links",
            doc_id_from_key(F.col("original")).alias("text_id"),
        )

    def surplus(self, max_blocks: int = 16) -> DataFrame:
        """Return the ``doc`` keys that have rows to drop.

        ``stays`` is true for the first key of a cluster, which is listed only if it has several
        rows, and false for all other keys.

        This needs fewer comparisons than counting edges. In a group of more than ``max_blocks``
        blocks, texts that are already connected are not compared, so the cost of a large
        near-duplicate cluster is linear rather than quadratic in its size.
        """
        clustered = self._classified(self._connecting_links(max_blocks))
        row_counts = clustered.groupBy(
            "doc", (F.col("doc") == F.col("root")).alias("stays")
        ).count()
        return row_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count")

    def _tiles(self, node_blocks: DataFrame, is_passive: Column) -> DataFrame:
        candidate_blocks = store(blocks.find_candidate_blocks(node_blocks, is_passive))
        candidate_texts, _ = split_by_bloom_filter(
            select_keyed_text(self.docs), F.col("doc"), candidate_blocks.select("doc")
        )
        return (
            candidate_texts.join(candidate_blocks, "doc")
            .dropDuplicates(["doc"])
            .withColumn("other", F.explode("others"))
            .select(
                F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"),
                *("block", "doc", "copies", "text"),
            )
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        schema = f"doc {KEY_TYPE}, leader {KEY_TYPE}, links long"
        summarize_edges = partial(_summarize_edges, self.threshold, self.shingle_words)
        return store(map_groups(tiles, ["low", "high"], summarize_edges, schema))

    def _connecting_links(self, max_blocks: int) -> DataFrame:
        """Return enough edges to determine the connected components.

        The blocks of a large node are first compared only with one hub block, which connects most
        texts. Texts still outside the node's largest component are then compared with all others.
        """
        node_blocks = blocks.assign_blocks(self.homes, self.block_weight)
        hub = F.when(F.count("*") > max_blocks, F.min("block"))
        hubs = store(node_blocks.groupBy("node").agg(hub.alias("hub")).dropna())
        if hubs.isEmpty():
            return self._links(self._tiles(node_blocks, F.lit(False)))
        is_spoke = F.coalesce(F.col("block") != F.col("hub"), F.lit(False))
        initial_edges = self._links(
            self._tiles(lookup_join(node_blocks, hubs, "node", "left"), is_spoke)
        )

        roots = connected_components(initial_edges.select("doc", "leader")).toDF(
            "doc", "root"
        )
        component = F.xxhash64(F.lit("component"), F.coalesce("root", "doc"))
        texts = store(
            self.homes.join(roots, "doc", "left").withColumn("main", component)
        )
        sizes = (
            texts.withColumn("node", F.explode("nodes")).groupBy("node", "main").count()
        )
        largest = F.max(F.struct("count", "main"))["main"].alias("main")
        main_components = store(
            lookup_join(sizes, hubs, "node", "semi").groupBy("node").agg(largest)
        )
        new_keys = main_components.select(
            "main", F.col("main").alias("new_home")
        ).distinct()
        rekeyed = lookup_join(texts, new_keys, "main", "left")
        rekeyed = rekeyed.withColumn("home", F.coalesce("new_home", "home"))
        node_blocks = lookup_join(
            blocks.assign_blocks(rekeyed, self.block_weight), main_components, "node"
        )
        return initial_edges.union(
            self._links(self._tiles(node_blocks, F.col("home") == F.col("main")))
        )

    def _classified(self, edges: DataFrame) -> DataFrame:
        roots = connected_components(edges.select("doc", "leader"))
        counts_and_roots = edges.select("doc", "links").unionByName(
            roots.withColumnRenamed("node", "doc"), allowMissingColumns=True
        )
        totals = counts_and_roots.groupBy("doc").agg(
            F.sum("links").alias("links"), F.min("root").alias("root")
        )
        by_text = self.texts.join(totals, "doc", "left").select(
            "digest",
            F.col("doc").alias("original"),
            "root",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        members = self.rows.select("doc_id", "doc", "digest")
        return lookup_join(
            members, by_text.filter("n_links > 0"), "digest", "left"
        ).select(
            "doc_id",
            "doc",
            F.coalesce("original", "doc").alias("original"),
            F.coalesce("root", "original", "doc").alias("root"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Drop exact and near-duplicates, keeping the row with the smallest id in each cluster."""
    duplicates = materialize_and_clean_up(
        docs.sparkSession, lambda: JaccardJoin.of(docs, forest).surplus()
    )
    candidates, unaffected = split_by_bloom_filter(
        docs, document_key(), duplicates.select("doc")
    )
    joined, temp_col = join_as_struct(candidates, duplicates, "left")
    # Rows with the same key may differ in other columns. The row hash is a deterministic tiebreaker.
    dedup_window = Window.partitionBy(document_key()).orderBy(temp_col)
    deduplicated = (
        joined.filter(~F.col(temp_col)["stays"].eqNullSafe(False))
        .withColumn(temp_col, F.xxhash64(F.struct("*").cast("string")))
        .withColumn(temp_col, F.row_number().over(dedup_window))
        .filter(F.col(temp_col) == 1)
    )
    return unaffected.union(deduplicated.drop(temp_col))


def _sign(forest: LSHForest, shingle_words: int, batch: pa.RecordBatch) -> Columns:
    words = Texts.of(batch["text"]).words()
    return {
        "doc_id": batch["doc_id"],
        "doc": batch["doc"],
        "digest": list(
            map(xxhash.xxh3_128_digest, np.split(words.hashes, words.bounds[1:-1]))
        ),
        "n_words": words.per_text,
        **forest.labels(*shingles(words, shingle_words)),
    }


def _verify_candidates(
    threshold: float, shingle_words: int, tile: pa.Table
) -> tuple[pa.Table, np.ndarray]:
    """Return the tile sorted by key and its Jaccard similarity matrix, with 0 for non-matches.

    Texts in the same block are compared only in that block's own tile, to avoid duplicate edges.
    """
    tile = tile.combine_chunks().sort_by("doc")
    hashes, offsets = shingles(Texts.of(tile["text"]).words(), shingle_words)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    rows = np.repeat(np.arange(len(tile)), np.diff(offsets))[order]
    is_new_hash = np.append(True, hashes[1:] != hashes[:-1])
    is_distinct = is_new_hash | np.append(True, rows[1:] != rows[:-1])
    rows = rows[is_distinct]
    is_new_hash = is_new_hash[is_distinct]
    sizes = np.bincount(rows, minlength=len(tile))

    is_shared = ~(is_new_hash & np.append(is_new_hash[1:], True))
    overlaps = _count_overlaps(
        len(tile), rows[is_shared], np.cumsum(is_new_hash[is_shared]) - 1
    )
    similarity = overlaps / (sizes[:, None] + sizes - overlaps)
    join_sides = (
        tile["block"].to_numpy()
        if tile["low"][0] != tile["high"][0]
        else np.arange(len(tile))
    )
    return tile, similarity * (
        (similarity >= threshold) & (join_sides[:, None] != join_sides)
    )


def _count_overlaps(n_rows: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Count the columns shared by each pair of rows, given the nonzero cells sorted by column."""
    overlaps = np.zeros((n_rows, n_rows))
    n_columns = columns.max(initial=-1) + 1
    chunk_width = max(_MATRIX_CELLS // n_rows, 1)
    for start in range(0, n_columns, chunk_width):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        matrix = np.zeros((n_rows, min(chunk_width, n_columns - start)), np.float32)
        matrix[rows[cells], columns[cells] - start] = 1
        overlaps += matrix @ matrix.T
    return overlaps


def _list_edges(threshold: float, shingle_words: int, tile: pa.Table) -> Columns:
    tile, similarity = _verify_candidates(threshold, shingle_words, tile)
    src, dst = np.nonzero(np.triu(similarity))
    return {
        "doc": tile["doc"].take(src),
        "other": tile["doc"].take(dst),
        "jaccard": similarity[src, dst],
    }


def _summarize_edges(threshold: float, shingle_words: int, tile: pa.Table) -> Columns:
    """Return each matched text's component root and number of matching rows within the tile."""
    tile, similarity = _verify_candidates(threshold, shingle_words, tile)
    adjacency = similarity > 0
    roots, previous = np.arange(len(tile)), None
    while not np.array_equal(roots, previous):
        previous = roots
        roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        roots = roots[roots]
    matched = np.flatnonzero(adjacency.any(axis=1))
    return {
        "doc": tile["doc"].take(matched),
        "leader": tile["doc"].take(roots[matched]),
        "links": adjacency[matched] @ tile["copies"].to_numpy(),
    }
