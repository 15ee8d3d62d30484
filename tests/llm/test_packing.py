import math
import random
import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from stridelake.llm.packing import assemble_sequences, best_fit, pack
from stridelake.llm.tokens import tokenize_pieces, tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, make_df


def collect_sequences(packed_rows, capacity: int) -> dict[int, list]:
    """Group rows by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def make_lengths_df(spark, lengths):
    return make_df(spark, list(enumerate(lengths)), "item bigint, length bigint")


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, vocabulary):
    rng = random.Random(0)
    alphabet = [*"ab1.'\n\t  　\x85\x1c€é", " ", " ", " ", "'s", "<|endoftext|>"]
    rows = [
        (n, "".join(rng.choices(alphabet, k=n))) for n in range(300)
    ] + EDGE_CASE_ROWS
    rows += [(1000 + n, " the" * n) for n in (62, 63, 64, 127, 128)]
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ends = range(len(token_ids) % 64 or 64, len(token_ids) + 1, 64)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            token_bytes = struct.pack(f"<{end - start}I", *token_ids[start:end])
            expected.append((doc_id, piece_index, start, end - start, token_bytes))
    pieces_df = tokenize_pieces(
        documents(spark, rows), tokenizer_file(vocabulary), max_tokens=64
    )
    assert_same_rows(pieces_df, expected)


def test_best_fit_selects_tightest_bin():
    assert best_fit([6, 7, 3, 4], 10) == ([0, 1, 1, 0], [0, 0, 7, 6], [10, 10])


def test_merging_underfull_bins_reduces_fragmentation_from_small_groups(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 9) for _ in range(2000)]
    packed_rows = pack(
        make_lengths_df(spark, lengths), 1000, group_items=16, fan_in=4
    ).collect()
    assert sorted(row[:2] for row in packed_rows) == list(enumerate(lengths))
    # Without merging, the 125 groups would produce 125 sequences.
    assert len(collect_sequences(packed_rows, 1000)) <= 1.5 * math.ceil(
        sum(lengths) / 1000
    )


def test_sequence_count_is_near_optimal(spark):
    rng = random.Random(1)
    lengths = [min(math.ceil(rng.lognormvariate(6, 1)), 2048) for _ in range(30_000)]
    packed_rows = pack(make_lengths_df(spark, lengths), group_items=3000).collect()
    assert len(collect_sequences(packed_rows, 2048)) < 1.003 * sum(lengths) / 2048


def test_emits_all_unmergeable_bins(spark):
    packed_rows = pack(
        make_lengths_df(spark, [6] * 300), 10, group_items=20, fan_in=4
    ).collect()
    assert len(collect_sequences(packed_rows, 10)) == 300


def test_invalid_lengths_get_null_offsets(spark):
    packed_rows = (
        pack(make_lengths_df(spark, [None, -1, 11, 0, 10]), 10)
        .orderBy("item")
        .collect()
    )
    assert [row.offset for row in packed_rows] == [None, None, None, 10, 0]


def test_sequences_concatenate_pieces_in_offset_order(spark):
    pieces_df = tokenize_pieces(
        documents(spark, EDGE_CASE_ROWS), tokenizer_file("byte_bpe_50k.json")
    )
    packed_df = pack(pieces_df)
    assert_same_rows(packed_df.select(pieces_df.columns), pieces_df)
    expected = [
        (sequence_id, [row.length for row in rows], b"".join(row.ids for row in rows))
        for sequence_id, rows in collect_sequences(packed_df.collect(), 2048).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_empty_table(spark):
    pieces_df = tokenize_pieces(
        documents(spark, []), tokenizer_file("byte_bpe_50k.json")
    )
    assert assemble_sequences(pack(pieces_df)).collect() == []
