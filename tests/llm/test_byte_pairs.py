import random
import string
import sys

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from stridelake.llm.byte_pairs import BytePairs
from stridelake.llm.tokens import tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, physical_plan

# The vocabulary's pre-tokenization pattern, in tiktoken's regex syntax.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary() -> BytePairs:
    return BytePairs.load(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoding(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, encoding):
    rng = random.Random(0)
    symbols = [*"aab10..!'\n\t 　\x85\x1cé日😀", " ", " ", "'s", "'ll", "<|endoftext|>"]
    unicode_chars = [
        chr(code) for code in range(sys.maxunicode // 5) if not 0xD800 <= code < 0xE000
    ]
    rows = [
        (n, "".join(rng.choices(symbols, k=n))) for n in range(200)
    ] + EDGE_CASE_ROWS
    rows += [
        (200 + n, "'s ".join(rng.choices(unicode_chars, k=200))) for n in range(50)
    ]
    rows += [
        (300, generate_text(1, 800).replace(" ", "")),
        (301, " " * 5001 + "a" + "." * 999),
    ]
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    # Keep the word lookup table small to exercise plenty of both hits and misses.
    encoded = vocabulary.encode(documents(spark, rows), table_words=5000)
    assert_same_rows(
        encoded.withColumn("decoded", vocabulary.decode(F.col("ids"))), expected
    )
    plan = physical_plan(encoded)
    assert "Exchange" not in plan and "from_json" not in plan


def test_chunked_encoding_of_long_words_matches_tiktoken(spark, vocabulary, encoding):
    rng = random.Random(1)
    length_by_alphabet = {
        string.ascii_lowercase: 100_000,
        "日本語の文章はとても長い": 10_000,
        "=-#*": 500,
    }
    words = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in length_by_alphabet.items()
    ]
    rows = list(enumerate(words + [words[0][:length] for length in range(60, 70)]))
    encoded = vocabulary.encode(documents(spark, rows))
    assert_same_rows(
        encoded, [(doc_id, encoding.encode_ordinary(text)) for doc_id, text in rows]
    )


def test_every_token_encodes_to_its_own_id(spark, vocabulary):
    tokens = spark.createDataFrame(pa.table({"token": list(vocabulary.ranks)}))
    encoded = tokens.repartition(4).withColumn(
        "ids", vocabulary.encode_word(F.col("token"))
    )
    assert all(row.ids == [vocabulary.ranks[row.token]] for row in encoded.collect())


def test_unknown_ids_decode_to_the_replacement_character(spark, vocabulary):
    ids = F.lit([vocabulary.ranks[b"\xff"], 10**6, -1])
    assert (
        spark.range(1).select(vocabulary.decode(ids)).first()[0]
        == b"\xff" + "��".encode()
    )


def test_empty_table(spark, vocabulary):
    assert vocabulary.encode(documents(spark, []), table_words=10).collect() == []
