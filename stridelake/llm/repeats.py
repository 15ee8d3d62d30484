"""Substring deduplication with a sparse word-level suffix array.

A word is a repeat if it lies in a window of ``min_words`` words that also occurs earlier in the
corpus, either in a document with a smaller id or earlier in the same document. Whitespace between
words is ignored.

1. Select each window's minimizer: the n-gram of ``seed_words`` words with the smallest hash.
   Identical windows select the same position and adjacent windows usually do, so only about one
   suffix in twenty is indexed and no repeat is missed.
2. Drop suffixes whose seed occurs only once, and fetch the surrounding words for the rest.
3. Sort the suffixes and compare adjacent ones to extend matches to the right, then extend the
   matching ranges to the left one word at a time.

To handle skew, the suffixes of a frequent seed are salted across shards, and a second stage
compares the first occurrences from each shard. In both stages, group size is bounded by
``shard_rows`` or the square root of the seed's count. Words are compared by 32-bit hashes. See the
package docs for edge cases in the input rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.documents import (
    KEY_TYPE,
    join_as_struct,
    document_key,
    select_keyed_text,
    rewrite_text,
    sanitized_text,
)
from stridelake.llm.sieve import split_by_bloom_filter
from stridelake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    store,
    rebatch_by_key,
)
from stridelake.llm.words import (
    GOLDEN_GAMMA,
    Spans,
    Texts,
    as_binary,
    mix,
    offsets_of,
    concat_ranges,
)
from stridelake.operators.skew import lookup_join

_LOW_32_BITS = np.uint64(0xFFFFFFFF)
_WORD = np.dtype("<u4")


def find_repeats(
    docs: DataFrame, min_words: int = 50, seed_words: int = 14, shard_rows: int = 256
) -> DataFrame:
    """Return the ``doc`` key and repeated word ``spans`` (start, end) of each document with repeats.

    Spans are sorted, zero-based and end-exclusive, and are never overlapping or adjacent.
    ``seed_words`` and ``shard_rows`` affect only performance, not the result.
    """
    if min(min_words, seed_words, shard_rows) < 1:
        raise ValueError("min_words, seed_words and shard_rows must be positive")
    index = _SparseSuffixes(min_words, min(seed_words, min_words))
    texts = select_keyed_text(docs).drop("doc_id")
    seeds = store(
        map_texts(texts, index.seeds, f"doc {KEY_TYPE}, place int, seed long")
    )
    shared_seeds = store(_shared_seeds(seeds, shard_rows))
    candidates, _ = split_by_bloom_filter(
        texts, F.col("doc"), shared_seeds.select("doc")
    )
    suffixes = map_texts(
        candidates.join(shared_seeds, "doc"),
        index.suffixes,
        f"shard long, suffix binary, before binary, doc {KEY_TYPE}, place int, is_split boolean",
    )
    sorted_suffixes = suffixes.repartition("shard").sortWithinPartitions(
        "shard", "suffix"
    )
    schema = f"doc {KEY_TYPE}, start int, end int, open_window long"
    matches = store(map_batches(sorted_suffixes, index.matches, schema))

    occurrence_window = Window.partitionBy("open_window").orderBy("doc", "start")
    cross_shard_matches = (
        matches.where(F.col("open_window").isNotNull())
        .withColumn("occurrence", F.row_number().over(occurrence_window))
        .where(F.col("occurrence") > 1)
        .drop("occurrence")
    )
    return store(
        _merge_spans(
            matches.where(F.col("open_window").isNull()).union(cross_shard_matches)
        )
    )


def remove_repeats(
    docs: DataFrame, repeats: DataFrame, spans_as: str | None = None
) -> DataFrame:
    """Return all documents with the ``find_repeats`` spans and their trailing whitespace removed.

    Other texts, including nulls, are unchanged. A text made up entirely of repeats becomes empty.
    If ``spans_as`` is set, a column with that name holds the removed spans.
    """
    candidates, unaffected = split_by_bloom_filter(
        docs, document_key(), repeats.select("doc")
    )
    joined, struct_col = join_as_struct(candidates, repeats, "left")
    spans = F.col(struct_col)["spans"]
    remove_spans_udf = F.udf(_remove_word_spans, "string", useArrow=True)
    affected_text = F.when(spans.isNotNull(), sanitized_text())
    result = rewrite_text(
        joined, remove_spans_udf(affected_text, spans["start"], spans["end"])
    )
    if spans_as:
        result = result.withColumn(spans_as, F.coalesce(spans, F.array()))
        unaffected = unaffected.withColumn(spans_as, F.array())
    return unaffected.union(
        result if spans_as == struct_col else result.drop(struct_col)
    )


def _shared_seeds(seeds: DataFrame, shard_rows: int) -> DataFrame:
    """Return the positions and shard counts of each document's non-unique seeds."""
    counts = seeds.groupBy("seed").count().where(F.col("count") > 1)
    n_shards = F.ceil(F.least(F.col("count") / shard_rows, F.sqrt("count"))).cast("int")
    repeated = store(counts.select("seed", n_shards.alias("shards")))
    candidates, _ = split_by_bloom_filter(seeds, F.col("seed"), repeated.select("seed"))
    shared = lookup_join(candidates, repeated, "seed")
    by_doc = shared.groupBy("doc").agg(
        F.collect_set(F.struct("place", "shards")).alias("seeds")
    )
    return by_doc.select("doc", F.col("seeds.place").alias("places"), "seeds.shards")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    merged = (
        spans.withColumn("opening", merged_start)
        .select("doc", F.max("opening").over(doc_window).alias("start"), "end")
        .groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return merged.groupBy("doc").agg(sorted_spans.alias("spans"))


def _remove_word_spans(
    text: str | None, starts: list[int], ends: list[int]
) -> str | None:
    if text is None:
        return None
    data = text.encode()
    words = Texts(np.frombuffer(data, np.uint8), np.array([0, len(data)])).words()
    offsets = np.append(words.starts, len(data))
    retained_ranges = zip([0, *offsets[ends]], [*offsets[starts], len(data)])
    cleaned = b"".join(data[start:end] for start, end in retained_ranges)
    return (cleaned.rstrip() if ends[-1] == len(words) else cleaned).decode()


@dataclass(frozen=True)
class _SparseSuffixes:
    """Executor-side steps of the sparse suffix array algorithm."""

    min_words: int
    seed_words: int

    @property
    def choices(self) -> int:
        """The number of candidate seeds per window."""
        return self.min_words - self.seed_words + 1

    def seeds(self, batch: pa.RecordBatch) -> Columns:
        words = Texts.of(batch["text"]).words()
        positions, seeds, _, _ = self._minimisers(words)
        rows = words.owners[positions]
        return {
            "doc": batch["doc"].take(rows),
            "place": positions - words.bounds[rows],
            "seed": seeds.view(np.int64),
        }

    def suffixes(self, batch: pa.RecordBatch) -> Columns:
        """Extract the requested suffixes and their left context, bounded by their windows."""
        words = Texts.of(batch["text"]).words()
        rows = np.repeat(
            np.arange(len(batch)), batch["places"].value_lengths().to_numpy()
        )
        doc_positions = batch["places"].flatten().to_numpy()
        n_shards = batch["shards"].flatten().to_numpy().astype(np.uint64)
        minimizers = self._minimisers(words)
        indices = np.searchsorted(minimizers[0], words.bounds[rows] + doc_positions)
        positions, seeds, first_windows, last_windows = (
            column[indices] for column in minimizers
        )

        docs = batch["doc"].take(rows)
        ids, versions = (field.to_numpy() for field in docs.flatten())
        salts = mix(
            mix((ids ^ versions).view(np.uint64)) + doc_positions.astype(np.uint64)
        )
        hashes = words.hashes.astype(_WORD)

        def pack_words(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            return as_binary(
                offsets_of(ends - starts), hashes[concat_ranges(starts, ends - starts)]
            )

        return {
            "shard": (seeds + salts % n_shards * GOLDEN_GAMMA).view(np.int64),
            "suffix": pack_words(positions, last_windows + self.min_words),
            "before": pack_words(first_windows, positions),
            "doc": docs,
            "place": doc_positions,
            "is_split": n_shards > 1,
        }

    def matches(self, batches: Batches) -> Iterator[Columns]:
        """Yield repeated spans, plus possible cross-shard repeats with ``open_window`` set."""
        for batch in rebatch_by_key(batches, "shard"):
            yield from self._extend(batch)

    def _minimisers(self, words: Spans) -> tuple[np.ndarray, ...]:
        """Return each minimizer's position and hash, and the first and last window selecting it."""
        ngram_hashes = words.gram_hashes(self.seed_words)
        rolling_min = (ngram_hashes & ~_LOW_32_BITS) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        windows = words.windows(self.min_words)
        positions = (rolling_min[windows] & _LOW_32_BITS).view(np.int64)
        run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
        run_ends = np.flatnonzero(np.diff(positions, append=-1))
        return (
            positions[run_starts],
            ngram_hashes[positions[run_starts]],
            windows[run_starts],
            windows[run_ends],
        )

    @staticmethod
    def _common_prefixes(
        batch: pa.RecordBatch, suffixes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's longest common prefix (LCP) length with the previous one in its shard."""
        lcp = np.logical_and.accumulate(suffixes[1:] == suffixes[:-1], axis=1).sum(
            axis=1
        )
        same_shard = np.diff(batch["shard"].to_numpy()) == 0
        return np.append(
            0, np.minimum.reduce([lcp, lengths[1:], lengths[:-1]]) * same_shard
        )

    def _extend(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        suffixes, suffix_lengths = _unpack_words(batch["suffix"], self.min_words)
        left_context, left_lengths = _unpack_words(
            batch["before"], self.choices, align_right=True
        )
        lcp = self._common_prefixes(batch, suffixes, suffix_lengths)
        positions = batch["place"].to_numpy()
        is_split = batch["is_split"].to_numpy(zero_copy_only=False)
        corpus_order = _corpus_order(batch["doc"], positions)
        prefix_hashes = np.cumsum(
            mix(suffixes + np.arange(self.min_words, dtype=np.uint64) * GOLDEN_GAMMA),
            axis=1,
        )

        starts, ends = np.zeros((2, len(batch)), np.int64)
        left_hashes = np.zeros(len(batch), np.uint64)
        for left in range(self.choices):
            right = self.min_words - left
            rows = corpus_order[
                ((left_lengths >= left) & (suffix_lengths >= right))[corpus_order]
            ]
            interval_ids = np.cumsum(lcp < right).astype(np.uint64)
            is_repeat = pd.Index(
                interval_ids[rows] * GOLDEN_GAMMA + left_hashes[rows]
            ).duplicated()
            # Every window of a suffix contains its seed, so the repeated windows form one span.
            matched = rows[is_repeat]
            starts[matched] = positions[matched] - left
            ends[matched] = np.maximum(ends[matched], positions[matched] + right)
            if len(unresolved := rows[~is_repeat & is_split[rows]]):
                window_hashes = (
                    left_hashes[unresolved] * GOLDEN_GAMMA
                    + prefix_hashes[unresolved, right - 1]
                )
                yield {
                    "doc": batch["doc"].take(unresolved),
                    "start": positions[unresolved] - left,
                    "end": positions[unresolved] + right,
                    "open_window": window_hashes.view(np.int64),
                }
            left_hashes = mix(left_hashes + left_context[:, -1 - left] + GOLDEN_GAMMA)
        matched = np.flatnonzero(ends)
        yield {
            "doc": batch["doc"].take(matched),
            "start": starts[matched],
            "end": ends[matched],
            "open_window": pa.nulls(len(matched), pa.int64()),
        }


def _unpack_words(
    column: pa.Array, width: int, align_right: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack word hashes into a zero-padded matrix and return it with the unpadded row lengths."""
    packed = Texts.of(column)
    lengths = np.diff(packed.offsets) // _WORD.itemsize
    mask = np.arange(width) < lengths[:, None]
    matrix = np.zeros(mask.shape, _WORD)
    matrix[mask[:, ::-1] if align_right else mask] = packed.data.view(_WORD)
    return matrix, lengths


def _corpus_order(docs: pa.StructArray, positions: np.ndarray) -> np.ndarray:
    """Return row indices sorted and deduplicated by document key and position."""
    keys = np.stack(
        [positions, *(field.to_numpy() for field in reversed(docs.flatten()))]
    )
    order = np.lexsort(keys)
    return order[np.append(True, np.diff(keys[:, order]).any(axis=0))]
