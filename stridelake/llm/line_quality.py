"""Score document quality by the fraction of content, using line-level classification.

Document and line features are extracted in one pass over the texts; later steps shuffle only those
features. A conditional random field (CRF) then labels each line as content or boilerplate.
Malformed rows are handled as described in the package docs. A text without words has no content
and is not kept.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.crf import ChainField
from stridelake.llm.documents import (
    KEY_TYPE,
    join_as_struct,
    select_keyed_text,
    rewrite_text,
    sanitized_text,
)
from stridelake.llm.tasks import Batches, Columns, map_batches, map_texts, store
from stridelake.llm.words import (
    Spans,
    Texts,
    as_lists,
    byte_set,
    families,
    mix,
    offsets_of,
)
from stridelake.operators.skew import lookup_join

# Line features and their initial weights. Positive weights indicate boilerplate.
_FEATURES = {
    "constant": -2.0,
    "shortness": 3.0,
    "symbol_share": 20.0,
    "separator_share": 8.0,
    "capital_share": 5.0,
    "digit_share": 4.0,
    "stutter_share": 8.0,
    "repeat_share": 1.0,
    "ends_sentence": -1.0,
    "seen_above": 2.0,
    "is_first": 0.0,
    "is_last": 0.0,
    "is_template": 6.0,
}
# The last feature is computed across the corpus; the others are computed per document.
_LOCAL_FEATURES = list(_FEATURES)[:-1]

DEFAULT_LINE_MODEL = ChainField(np.array(list(_FEATURES.values())), 0.5 * np.eye(2))

_BASE_SYMBOLS = byte_set(b"#*$%&|<>")
_SYMBOLS = byte_set(b"#*$%&|<>!=_~^{}[]\\/@")
_CAPITALS = byte_set(string.ascii_uppercase.encode())
_DIGITS = byte_set(string.digits.encode())
_UTF8_CONTINUATION_BYTES = byte_set(bytes(range(0x80, 0xC0)))
_SENTENCE_ENDS = list(b'.?!"')

_TEMPLATE_FAMILIES = 4
_LINES_PER_EXAMPLE = 16

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_COUNTS_SCHEMA = f"doc_id long, doc {KEY_TYPE}, " + ", ".join(
    f"{name} long" for name in _COUNTS
)


def extract_line_features(docs: DataFrame) -> DataFrame:
    """Extract document and line features for ``fit_line_model`` and ``classify_lines``."""
    schema = f"""{_COUNTS_SCHEMA}, family long, has_words array<boolean>, line_hashes array<long>,
        line_chars array<long>, features array<float>"""
    features_df = store(
        map_texts(select_keyed_text(docs), _extract_batch_features, schema)
    )
    template_positions = F.coalesce("templates", F.array().cast("array<int>"))
    joined = features_df.drop("family", "line_hashes").join(
        _find_template_lines(features_df), "doc", "left"
    )
    return store(joined.withColumn("templates", template_positions))


def fit_line_model(
    features_df: DataFrame, labels: DataFrame, max_examples: int = 3000
) -> ChainField:
    """Train the CRF from document-level ``labels`` (doc_id, quality).

    Template lines count as boilerplate, as do lines of quality 0 documents that score poorly in
    isolation. Including their good lines would teach the model to flag a line based only on its
    neighbours. Training samples ``max_examples`` sequences of up to 16 lines. Null labels are
    ignored, and conflicting labels resolve to the lower quality. Returns ``DEFAULT_LINE_MODEL``
    if there are no labels.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 0).alias("poor")
    )
    sampled = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    seq_len = _LINES_PER_EXAMPLE
    n_features = len(_LOCAL_FEATURES)
    first_line = F.col("first")
    examples = (
        features_df.join(F.broadcast(sampled), "doc_id")
        .where(F.size("line_chars") > 0)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), F.size("line_chars") - 1, F.lit(seq_len))),
        )
        .select(
            F.xxhash64("doc", "first").alias("lot"),
            F.slice(
                "features", first_line * n_features + 1, seq_len * n_features
            ).alias("features"),
            F.filter(
                F.transform("templates", lambda position: position - first_line),
                lambda position: position.between(0, seq_len - 1),
            ).alias("templates"),
            "poor",
        )
    )
    sequences = []
    for example in examples.orderBy("lot").take(max_examples):
        features = _add_template_feature(np.array(example.features), example.templates)
        sequences.append((features, (features[:, -1] > 0) | example.poor))
    single_lines = [
        (x[i, None], y[i, None]) for x, y in sequences for i in range(len(y))
    ]
    single_line_weights = DEFAULT_LINE_MODEL.fit(single_lines).weights
    return DEFAULT_LINE_MODEL.fit(
        [(x, y & (x @ single_line_weights > 0)) for x, y in sequences]
    )


def classify_lines(
    features_df: DataFrame,
    model: ChainField,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return one row per document with its counts, line labels and filter decision.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in repeated trigrams. ``base_failed`` flags documents with too few words or too
    many repeated words. ``boilerplate`` has one flag per line; blank lines are never flagged.
    ``kept`` requires passing the base rules and a ``content_share``, measured over word characters,
    of at least ``min_content_share``.
    """
    schema = f"{_COUNTS_SCHEMA}, content_share double, boilerplate array<boolean>"
    labelled = map_batches(features_df, partial(_label_batches, model), schema)
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_filter = ~base_failed & (F.col("content_share") >= min_content_share)
    flag_cols = [base_failed.alias("base_failed"), passes_filter.alias("kept")]
    return labelled.select(
        "doc_id", *_COUNTS, *flag_cols, "content_share", "boilerplate", "doc"
    )


def strip_boilerplate(docs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the documents kept by ``classify_lines``, with boilerplate lines removed."""
    accepted = predictions.where("kept").select("doc", "boilerplate").distinct()
    joined, struct_col = join_as_struct(docs, accepted, "inner")
    lines = F.zip_with(
        F.split(sanitized_text(), "\n"),
        F.col(struct_col)["boilerplate"],
        lambda line, is_boilerplate: F.when(~is_boilerplate, line),
    )
    return rewrite_text(joined, F.array_join(lines, "\n")).drop(struct_col)


def _find_template_lines(features_df: DataFrame) -> DataFrame:
    """Return the positions of the lines that each document shares with unrelated documents.

    Lines from a heavily duplicated document are also frequent, but span few ``family`` groups.
    """
    lines = features_df.select(
        "doc", "family", F.posexplode("line_hashes").alias("place", "line")
    )
    counts = lines.groupBy("line", "family").count()
    line_stats = counts.groupBy("line").agg(
        F.count("*").alias("families"), F.sum("count").alias("uses")
    )
    templates = line_stats.where(
        (F.col("families") >= _TEMPLATE_FAMILIES)
        & (4 * F.col("families") >= F.col("uses"))
    )
    template_lines = lookup_join(
        lines, store(templates.select("line")), "line", "left_semi"
    )
    return template_lines.groupBy("doc").agg(F.collect_set("place").alias("templates"))


def _extract_batch_features(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    words, all_lines = texts.words(), texts.lines()
    first_words = np.searchsorted(words.starts, all_lines.starts)
    has_words = np.searchsorted(words.starts, all_lines.ends) > first_words
    line_bounds = offsets_of(has_words)[all_lines.bounds]
    lines = Spans(
        texts, all_lines.starts[has_words], all_lines.ends[has_words], line_bounds
    )
    word_bounds = np.append(first_words[has_words], len(words))

    n_words = np.diff(word_bounds)
    n_chars = _segment_sums(words.ends - words.starts, word_bounds) - lines.count(
        _UTF8_CONTINUATION_BYTES
    )
    is_repeated = _in_repeated_trigram(words)
    is_separator = words.count(_SYMBOLS) == words.ends - words.starts
    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[word_bounds[:-1]] = False
    is_duplicate_line = pd.Index(
        _salt_hashes_by_text(lines.hashes, lines.owners)
    ).duplicated()
    line_indices = np.arange(len(lines))
    features = {
        "constant": np.ones(len(lines)),
        "shortness": 1 / np.sqrt(n_words),
        "symbol_share": lines.count(_SYMBOLS) / n_chars,
        "separator_share": _segment_sums(is_separator, word_bounds) / n_words,
        "capital_share": lines.count(_CAPITALS) / n_chars,
        "digit_share": lines.count(_DIGITS) / n_chars,
        "stutter_share": _segment_sums(repeats_previous, word_bounds) / n_words,
        "repeat_share": _segment_sums(is_repeated, word_bounds) / n_words,
        "ends_sentence": np.isin(
            texts.data[words.ends[word_bounds[1:] - 1] - 1], _SENTENCE_ENDS
        ),
        "seen_above": is_duplicate_line,
        "is_first": line_indices == line_bounds[lines.owners],
        "is_last": line_indices + 1 == line_bounds[lines.owners + 1],
    }
    matrix = np.column_stack([features[name] for name in _LOCAL_FEATURES]).astype(
        np.float32
    )
    return {
        "doc_id": batch["doc_id"],
        "doc": batch["doc"],
        "n_words": words.per_text,
        "word_chars": _segment_sums(n_chars, line_bounds),
        "n_symbols": texts.whole().count(_BASE_SYMBOLS),
        "n_dup_lines": _segment_sums(is_duplicate_line, line_bounds),
        "n_repeat_words": _segment_sums(is_repeated, words.bounds),
        "family": families(words),
        "has_words": as_lists(all_lines.bounds, has_words),
        "line_hashes": as_lists(line_bounds, lines.hashes.view(np.int64)),
        "line_chars": as_lists(line_bounds, n_chars),
        "features": as_lists(line_bounds * len(_LOCAL_FEATURES), matrix.ravel()),
    }


def _in_repeated_trigram(words: Spans) -> np.ndarray:
    starts = words.windows(3)
    trigram_hashes = _salt_hashes_by_text(
        words.gram_hashes(3)[starts], words.owners[starts]
    )
    repeated_starts = starts[pd.Index(trigram_hashes).duplicated(keep=False)]
    mask = np.zeros(len(words), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so they only match within the same text."""
    return hashes ^ mix(text_indices.astype(np.uint64))


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(offsets_of(values)[bounds])


def _add_template_feature(
    local_features: np.ndarray, template_indices: np.ndarray | list[int]
) -> np.ndarray:
    """Build the full feature matrix, one row per line, by appending ``is_template``."""
    matrix = np.zeros((len(local_features) // len(_LOCAL_FEATURES), len(_FEATURES)))
    matrix[:, :-1] = local_features.reshape(-1, len(_LOCAL_FEATURES))
    matrix[template_indices, -1] = 1
    return matrix


def _flatten(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values, offsets_of(column.value_lengths().to_numpy())


def _label_batches(model: ChainField, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        n_chars, bounds = _flatten(batch["line_chars"])
        template_positions, template_bounds = _flatten(batch["templates"])
        template_indices = template_positions + np.repeat(
            bounds[:-1], np.diff(template_bounds)
        )
        features = _add_template_feature(
            _flatten(batch["features"])[0], template_indices
        )
        labels = np.zeros(len(n_chars), bool)
        for start, end in zip(bounds, bounds[1:]):
            labels[start:end] = model.viterbi(features[start:end])
        has_words, all_bounds = _flatten(batch["has_words"])
        boilerplate = np.zeros(len(has_words), bool)
        boilerplate[has_words] = labels
        yield {
            **{name: batch[name] for name in ("doc_id", "doc", *_COUNTS)},
            "content_share": _segment_sums(n_chars * ~labels, bounds)
            / np.maximum(_segment_sums(n_chars, bounds), 1),
            "boilerplate": as_lists(all_bounds, boilerplate),
        }
