"""Select documents that resemble a target corpus using importance resampling.

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
taking the top ``k`` samples ``k`` documents without replacement. See Xie et al., "Data Selection
for Language Models via Importance Resampling" (2023).

Malformed rows are handled as described in the package docs. A text without words has log weight 0.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.documents import select_keyed_text, sample_ids
from stridelake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    store,
    text_slices,
)
from stridelake.llm.words import Texts

_QUANTILE_ERROR = 0.001


def fit_log_ratios(
    docs: DataFrame,
    targets: DataFrame,
    buckets: int = 1 << 15,
    smoothing: float = 100.0,
    max_targets: int = 500_000,
) -> np.ndarray:
    """Estimate the log ratio of target to raw probability for each n-gram bucket.

    The raw model uses all of ``docs``. The target model uses the documents whose ``doc_id`` is in
    ``targets``, sampled down to at most ``max_targets`` ids. The ``smoothing`` pseudocount shrinks
    each bucket's ratio towards 1, so all ratios are 1 when there are no targets.
    """
    target_ids = F.broadcast(
        sample_ids(targets, max_targets).withColumn("chosen", F.lit(True))
    )
    flagged_docs = select_keyed_text(docs).join(target_ids, "doc_id", "left")
    texts = flagged_docs.select("text", F.col("chosen").isNotNull().alias("is_target"))
    counts = map_batches(
        texts, partial(_count, buckets), "bucket long, raw long, target long"
    )
    totals = counts.groupBy("bucket").sum("raw", "target").toArrow()
    bucket_ids, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(buckets)
    log_ratios[bucket_ids] = np.log(
        (target_counts + smoothing) / (expected_counts + smoothing)
    )
    return log_ratios


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of rows; return doc_id, log_weight, sample_key and kept for every row.

    The noise is derived from a hash of the document and ``seed``, so task retries are
    deterministic. Rows tied with the last sampled row, such as its duplicates, are also kept.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must be between 0 and 1")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc", F.lit(seed)), 12) + 0.5) / 2.0**52
    with_noise = select_keyed_text(docs).select(
        "doc_id", "text", (-F.log(-F.log(uniform))).alias("noise")
    )
    schema = "doc_id long, log_weight double, sample_key double"
    weighted = store(
        map_texts(with_noise, partial(_compute_weights, log_ratios), schema)
    )
    sample_size = round(fraction * weighted.count())
    cutoff = (
        kth_largest(weighted, "sample_key", sample_size)
        if sample_size
        else float("inf")
    )
    return weighted.withColumn("kept", F.col("sample_key") >= cutoff)


def kth_largest(df: DataFrame, column: str, k: int, max_sorted: int = 10_000) -> float:
    """Return the exact ``k``-th largest value, sorting at most ``max_sorted`` values.

    Approximate quantiles bracket the value, and exact counts determine which range contains it.
    Each pass retains about 1 in 200 values.
    """
    value, count = F.col(column), df.count()
    while k > max_sorted:
        probabilities = np.clip(
            1 - k / count + np.array([-2, 2]) * _QUANTILE_ERROR, 0, 1
        )
        low, high = df.approxQuantile(column, probabilities.tolist(), _QUANTILE_ERROR)
        predicates = value > high, value >= high, value > low, value >= low
        n_gt_high, n_ge_high, n_gt_low, n_ge_low = df.agg(
            *map(F.count_if, predicates)
        ).first()
        if n_gt_high < k <= n_ge_high or n_gt_low < k <= n_ge_low:
            return high if k <= n_ge_high else low
        if k <= n_gt_high:
            df, count = df.filter(value > high), n_gt_high
        elif k <= n_gt_low:
            df = df.filter((value > low) & (value < high))
            k, count = k - n_ge_high, n_gt_low - n_ge_high
        else:
            df = df.filter(value < low)
            k = k - n_ge_low
            count = count - n_ge_low
    return df.orderBy(value.desc()).limit(k).agg(F.min(value)).first()[0]


def _hash_ngrams(batch: pa.RecordBatch, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every unigram and bigram."""
    words = Texts.of(batch["text"]).words(split_marks=True)
    bigram_starts = words.windows(2)
    hashes = np.concatenate([words.hashes, words.gram_hashes(2)[bigram_starts]])
    bucket_ids = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return bucket_ids.view(np.int64), np.concatenate(
        [words.owners, words.owners[bigram_starts]]
    )


def _count(buckets: int, batches: Batches) -> Iterator[Columns]:
    raw_counts, target_counts = np.zeros((2, buckets), np.int64)
    for batch in text_slices(batches):
        bucket_ids, row_indices = _hash_ngrams(batch, buckets)
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        raw_counts += np.bincount(bucket_ids, minlength=buckets)
        target_counts += np.bincount(
            bucket_ids[is_target[row_indices]], minlength=buckets
        )
    nonempty = np.flatnonzero(raw_counts)
    yield {
        "bucket": nonempty,
        "raw": raw_counts[nonempty],
        "target": target_counts[nonempty],
    }


def _compute_weights(log_ratios: np.ndarray, batch: pa.RecordBatch) -> Columns:
    bucket_ids, row_indices = _hash_ngrams(batch, len(log_ratios))
    log_weights = np.bincount(
        row_indices, log_ratios[bucket_ids], minlength=len(batch)
    ).astype(float)
    sample_keys = log_weights + batch["noise"].to_numpy()
    return {
        "doc_id": batch["doc_id"],
        "log_weight": log_weights,
        "sample_key": sample_keys,
    }
