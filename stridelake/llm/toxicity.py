"""Toxicity scoring with a weighted lexicon.

Texts and terms are normalized the same way. A single Aho-Corasick pass finds whole-word matches of
all terms and exception phrases. The weights of terms outside exception phrases are summed and
normalized by text length. A text with no words scores 0. See the package docstring for how
malformed rows are handled.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.documents import (
    KEY_TYPE,
    select_keyed_text,
    sample_ids,
    sanitized_text,
)
from stridelake.llm.folding import normalize_words
from stridelake.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    prepare_workers,
    store,
    text_slices,
)
from stridelake.llm.words import Texts, families

THRESHOLD = 0.3

# Default weights for English insults, used unless overridden by weights learned from labels.
_INSULTS = {
    "asshole": 1.0,
    "bastard": 0.8,
    "bitch": 1.0,
    "cretin": 1.0,
    "drop dead": 0.8,
    "dumbass": 1.0,
    "fuck you": 1.5,
    "go to hell": 1.0,
    "idiot": 1.0,
    "imbecile": 1.0,
    "jerk": 0.5,
    "kill yourself": 2.0,
    "loser": 0.6,
    "moron": 1.0,
    "piece of shit": 1.5,
    "scum": 0.8,
    "shut up": 0.4,
    "stupid": 0.6,
}

# Harmless phrases containing a word that is an insult in other contexts.
_EXCEPTIONS = (
    "bastard sword",
    "clown fish",
    "drop dead gorgeous",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash can",
)

# Smoothing added to the word count so that one mild term does not flag a short text.
_PADDING_WORDS = 400
# Weight per word at which the score is 0.5.
_HALF_DENSITY = 0.005

# Priors: the fraction of words that are toxic terms, and P(text is toxic | it contains a term).
_TERM_SHARE = 0.001
_TERM_PRECISION = 0.93
_MIN_WEIGHT = 0.2


@dataclass(frozen=True)
class Lexicon:
    """Positively weighted words or phrases, plus exception phrases in which they are ignored."""

    weights: Mapping[str, float] = field(default_factory=lambda: _INSULTS)
    exceptions: Sequence[str] = _EXCEPTIONS


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    max_examples: int = 40_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend ``base`` with up to ``max_terms`` toxic words learned from (doc_id, toxic) labels.

    Fits on a sample of at most ``max_examples`` labelled documents, with a fifth of that limit
    reserved for toxic ones. A word's weight is the posterior probability that it is a toxic term,
    given its toxic and clean document frequencies. Near-duplicates count once; otherwise every rare
    word in a heavily duplicated text would look toxic. Null labels are ignored, and conflicting
    labels resolve to toxic.
    """
    examples = store(_sample_examples(docs, labels, max_examples))
    num_toxic, total = examples.agg(F.count_if("toxic"), F.count("*")).first()
    if not 0 < num_toxic < _TERM_PRECISION * total:
        return base
    texts = (
        select_keyed_text(docs)
        .join(F.broadcast(examples), "doc")
        .select("text", "toxic", "rows")
    )
    counts = map_batches(texts, _count_words, "term string, toxic double, clean double")
    log_odds = (
        F.round(F.sum("toxic")) * math.log(_TERM_PRECISION * total / num_toxic)
        + F.round(F.sum("clean"))
        * math.log((1 - _TERM_PRECISION) * total / (total - num_toxic))
        + math.log(_TERM_SHARE)
    )
    terms = counts.groupBy("term").agg(log_odds.alias("evidence"))
    weighted = terms.withColumn("weight", 1 / (1 + F.exp(-F.col("evidence"))))
    ranked = weighted.filter(F.col("weight") >= _MIN_WEIGHT).orderBy(
        F.desc("evidence"), "term"
    )
    learned_weights = {row.term: row.weight for row in ranked.take(max_terms)}
    return Lexicon({**base.weights, **learned_weights}, base.exceptions)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return each row's doc_id and toxicity ``score`` in [0, 1), where 0 means clean."""
    return docs.select(
        F.col("doc_id").cast("long"), _score(docs, lexicon).alias("score")
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Requires no shuffle."""
    return docs.filter(_score(docs, lexicon) < threshold)


class Matcher:
    """Aho-Corasick matcher that scores normalized text against a lexicon."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        for phrase, weight in {
            **lexicon.weights,
            **dict.fromkeys(lexicon.exceptions),
        }.items():
            if words := normalize_words(phrase):
                self._automaton.add_word(
                    _join_and_pad(words), (len(_join_and_pad(words)), weight)
                )
        self._automaton.make_automaton()

    def score(self, text: str) -> float:
        if not len(self._automaton):
            return 0.0
        words = normalize_words(text)
        matches = [
            (end - length, -end, weight)
            for end, (length, weight) in self._automaton.iter(_join_and_pad(words))
        ]
        total, exception_end = 0.0, -1
        # Sort by start, longest first, so an exception phrase precedes the terms it contains.
        for _, negated_end, weight in sorted(matches):
            if weight is None:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                total += weight
        return total / (total + _HALF_DENSITY * (len(words) + _PADDING_WORDS))


def _join_and_pad(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _score(docs: DataFrame, lexicon: Lexicon) -> Column:
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.score(text.as_py()) for text in texts], pa.float64()
            )

    return toxicity(sanitized_text())


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled documents, keeping one per near-duplicate cluster and label.

    Returns ``doc``, ``toxic`` and ``rows``, the number of rows with the same document key.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic") != 0).alias("toxic")
    )
    toxic_ids, clean_ids = (
        sample_ids(doc_labels.filter(F.col("toxic") == label), size).withColumn(
            "toxic", F.lit(label)
        )
        for label, size in ((True, limit // 5), (False, limit - limit // 5))
    )
    texts = select_keyed_text(docs).join(
        F.broadcast(toxic_ids.union(clean_ids)), "doc_id"
    )
    clustered = map_texts(
        texts, _assign_families, f"doc {KEY_TYPE}, toxic boolean, family long"
    )
    counts = clustered.groupBy("family", "toxic", "doc").agg(F.count("*").alias("rows"))
    deduped = counts.groupBy("family", "toxic").agg(
        F.min(F.struct("doc", "rows")).alias("first")
    )
    # Reapply the limit because one doc_id can map to many documents.
    return deduped.select("first.*", "toxic").orderBy(F.xxhash64("doc")).limit(limit)


def _assign_families(batch: pa.RecordBatch) -> Columns:
    words = Texts.of(batch["text"]).words()
    return {"doc": batch["doc"], "toxic": batch["toxic"], "family": families(words)}


def _count_words(batches: Batches) -> Iterator[Columns]:
    """Yield partial toxic and clean document frequencies per word. Duplicate rows sum to one."""
    for batch in text_slices(batches, 8 << 20):
        counters: dict[tuple[bool, int], Counter] = {}
        for row in batch.to_pylist():
            counter = counters.setdefault((row["toxic"], row["rows"]), Counter())
            counter.update(set(normalize_words(row["text"])))
        for (is_toxic, num_copies), counter in counters.items():
            freqs = [count / num_copies for count in counter.values()]
            zeros = [0.0] * len(counter)
            toxic_freqs, clean_freqs = (freqs, zeros) if is_toxic else (zeros, freqs)
            yield {"term": list(counter), "toxic": toxic_freqs, "clean": clean_freqs}
