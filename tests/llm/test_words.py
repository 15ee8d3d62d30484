import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stridelake.llm.arrays import offsets
from stridelake.llm.documents import select_keyed_text
from stridelake.llm.sieve import split_by_bloom_filter
from stridelake.llm.tasks import text_slices, rebatch_by_key
from stridelake.llm.words import Spans, Texts
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("ab\x00é😀 \n\t", max_size=40), min_size=1, max_size=6)


def decode_spans(spans: Spans) -> list[list[str]]:
    decoded = [
        bytes(spans.texts.data[start:end]).decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    return [decoded[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])]


@given(TEXTS)
def test_word_and_line_hashes_of_sliced_array_match_only_for_equal_text(texts):
    text_batch = Texts.of(pa.array(["before", *texts, "after"]).slice(1, len(texts)))
    assert decode_spans(text_batch.words()) == list(map(words_of, texts))
    assert decode_spans(text_batch.lines()) == [text.split("\n") for text in texts]
    for spans in text_batch.words(), text_batch.lines():
        decoded = sum(decode_spans(spans), [])
        assert (
            len(set(zip(decoded, spans.hashes)))
            == len(set(decoded))
            == len(set(spans.hashes))
        )


@given(TEXTS, st.integers(1, 50))
def test_batch_slicing_preserves_complete_texts(texts, size):
    slices = text_slices([pa.record_batch({"text": texts})], size)
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3, 4], [4])
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert rebatched_keys == [[1, 1], [2, 2, 2, 2, 3], [4, 4]]


def test_offsets_of_short_and_long_arrays(spark):
    length_arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 1000)]
    df = spark.createDataFrame(
        [(lengths,) for lengths in length_arrays], "lengths array<int>"
    )
    actual = [row[0] for row in df.select(offsets(F.col("lengths"))).collect()]
    assert actual == [
        np.cumsum([0, *lengths])[:-1].tolist() for lengths in length_arrays
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).withColumns({"word": F.lit(1), "bits": F.lit(2)})
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, F.col("id"), spark.range(0, 100_000, 10)
    )
    assert candidates_df.columns == unmatched_df.columns == df.columns
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert 100_000 - unmatched_df.count() == candidates_df.count() < 11_500


def test_replaces_invalid_utf8_bytes(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert select_keyed_text(docs).first().text == "a�b"
