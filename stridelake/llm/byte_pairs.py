"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Each word is encoded by a fold over its bytes that applies merges in rank order, looking up ranks in
a literal map. The fold is expensive, so it only runs on distinct words: once per corpus for
frequent words, and once per block of texts for rare ones. Arrow code extracts each block's distinct
words and reassembles their token ids. As a result, only word counts are shuffled, never document
text, and the broadcast size is bounded.

Edge cases follow the package conventions; empty or null text produces no token ids.
"""

import base64
import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import let
from stridelake.llm.documents import select_keyed_text
from stridelake.llm.tasks import Batches, Columns, map_batches, store, text_slices
from stridelake.llm.word_edges import split_words
from stridelake.llm.words import as_lists

# Letters and numbers added in Unicode 14 to 16, which Java 17 does not recognize.
_NEWER_LETTERS = """
    870-887 889-88E 8B5 8C8-8C9 C5D CDD 170D 171F 1B4C 1C89-1C8A 2C2F 2C5F 9FFD-9FFF A7C0-A7C1
    A7CB-A7CD A7D0-A7D1 A7D3 A7D5-A7DC A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592 10594-10595
    10597-105A1 105A3-105B1 105B3-105B9 105BB-105BC 105C0-105F3 10780-10785 10787-107B0 107B2-107BA
    10D4A-10D65 10D6F-10D85 10EC2-10EC4 10F70-10F81 11071-11072 11075 1123F-11240 11380-11389 1138B
    1138E 11390-113B5 113B7 113D1 113D3 11740-11746 11AB0-11ABF 11BC0-11BE0 11F02 11F04-11F10
    11F12-11F33 12F90-12FF0 1342F 13441-13446 13460-143FA 16100-1611D 16A70-16ABE 16D40-16D6C 18CFF
    1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE 1B11F-1B122 1B132 1B155 1DF00-1DF1E 1DF25-1DF2A 1E030-1E06D
    1E290-1E2AD 1E4D0-1E4EB 1E5D0-1E5ED 1E5F0 1E7E0-1E7E6 1E7E8-1E7EB 1E7ED-1E7EE 1E7F0-1E7FE
    2A6DE-2A6DF 2B735-2B739 2EBF0-2EE5D 31350-323AF
"""
_NEWER_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 11F50-11F59 16130-16139 16AC0-16AC9 16D70-16D79 1CCF0-1CCF9
    1D2C0-1D2D3 1E4F0-1E4F9 1E5F1-1E5FA
"""

# Longer words are excluded from the lookup table, to bound its size in bytes as well as rows.
_MAX_TABLE_WORD_BYTES = 32

# The fold scans a word once per merge, so longer words are split into parts first.
_MAX_UNSPLIT_BYTES = 64

_BLOCK_BYTES = 4 << 20
_STEPS_PER_RUN = 256
_IDS = pa.list_(pa.int32())


def _build_char_class(hex_ranges: str) -> str:
    """Build a regex character class from hex ranges, with a fast reject for common characters."""
    escaped = (
        "-".join(f"\\x{{{code}}}" for code in item.split("-"))
        for item in hex_ranges.split()
    )
    return rf"[[^\x00-\x{{86F}}]&&[{''.join(escaped)}]]"


_LETTER = r"\p{L}" + _build_char_class(_NEWER_LETTERS)
_NUMBER = r"\p{N}" + _build_char_class(_NEWER_NUMBERS)

# The pre-tokenization pattern for GPT-2 style vocabularies, in Java regex syntax.
SPLIT_PATTERN = (
    rf"(?U)'(?:s|t|re|ve|m|ll|d)| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^\s{_LETTER}{_NUMBER}]+"
    r"|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class BytePairs:
    """A BPE vocabulary mapping each token's bytes to its rank, which is also its token id.

    Assumes the BPE training invariants: every byte is a token, and tokens rank after their parts.
    """

    ranks: Mapping[bytes, int]

    @classmethod
    def load(cls, path: str) -> "BytePairs":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, docs: DataFrame, table_words: int = 1 << 20) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` per row. ``table_words`` only affects performance."""
        texts = select_keyed_text(docs).drop("doc")
        frequent = _frequent_words(texts, table_words)
        table = frequent.withColumn("ids", self.encode_text(F.col("word"))).toArrow()
        blocks = map_batches(
            texts,
            partial(
                _look_up_words,
                docs.sparkSession.sparkContext.broadcast(table.combine_chunks()),
            ),
            """doc_ids array<long>, bounds array<long>, uses binary, known array<array<int>>,
            rare array<string>""",
        )
        encoded_blocks = blocks.withColumn(
            "rare", F.transform("rare", self.encode_text)
        )
        return map_batches(
            encoded_blocks, _assemble_token_ids, "doc_id long, ids array<int>"
        )

    def encode_text(self, text: Column) -> Column:
        """Encode text to token ids using only built-in functions, without deduplicating words.

        Repartition DataFrames from ``createDataFrame`` first. Spark evaluates expressions on local
        relations before constant folding, and would reparse the rank map for every lookup.
        """
        words = F.regexp_extract_all(text, F.lit(SPLIT_PATTERN), 0)
        return F.flatten(F.transform(words, self.encode_word))

    def encode_word(self, word: Column) -> Column:
        """Encode a single word, given as a string or binary, to token ids."""
        parts = let(word.cast("binary"), self._independent_parts)
        return F.flatten(F.transform(parts, self._encode_part))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes. Out-of-vocabulary ids decode to U+FFFD."""
        tokens = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = base64.b64encode(token).decode()
        # array_join only accepts strings, but casts between string and binary preserve the bytes.
        vocab = _literal(tokens, "array<binary>").cast("array<string>")
        joined = F.array_join(
            F.transform(ids, lambda token: F.get(vocab, token)), "", "�"
        )
        return joined.cast("binary")

    def _independent_parts(self, word: Column) -> Column:
        """Split a long word where no merge can occur: between bytes never adjacent in any token."""
        successors = [set() for _ in range(256)]
        for left, right in chain.from_iterable(map(pairwise, self.ranks)):
            successors[left].add(right)
        mergeable = _literal(list(map(sorted, successors)), "array<array<int>>")

        def byte_at(pos: Column) -> Column:
            return F.ascii(F.decode(F.substring(word, pos, 1), "ISO-8859-1"))

        def is_part_start(pos: Column) -> Column:
            return (pos == 1) | ~F.array_contains(
                mergeable[byte_at(pos - 1)], byte_at(pos)
            )

        def split_at(starts: Column) -> Column:
            ends = F.array_append(
                F.slice(starts, 2, F.size(starts)), F.length(word) + 1
            )
            return F.zip_with(
                starts, ends, lambda start, end: word.substr(start, end - start)
            )

        starts = F.filter(F.sequence(F.lit(1), F.length(word)), is_part_start)
        return F.when(
            F.length(word) > _MAX_UNSPLIT_BYTES, let(starts, split_at)
        ).otherwise(F.array(word))

    def _encode_part(self, part: Column) -> Column:
        byte_ids = _literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<int>"
        )
        characters = F.split(F.decode(part, "ISO-8859-1"), "")
        initial_ids = F.transform(
            characters, lambda character: byte_ids[F.ascii(character)]
        )
        return let(initial_ids, lambda ids: _apply_merges(ids, self._rank_map))

    @cached_property
    def _rank_map(self) -> "_RankMap":
        return _RankMap(self.ranks)


class _RankMap:
    """A hash map from token pair to merge rank, stored as Spark literals.

    The bucket and left token uniquely determine the right token, so only left tokens are stored.
    """

    # Hash multiplier that spreads out single-byte pairs, which are hot keys with adjacent ids.
    _SPREAD = 1021

    def __init__(self, ranks: Mapping[bytes, int]):
        self._mask = (1 << max(ranks.values()).bit_length()) - 1
        buckets = [{} for _ in range(self._mask + 1)]
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                left = ranks.get(token[:split], rank)
                right = ranks.get(token[split:], rank)
                if left < rank and right < rank:
                    buckets[(left * self._SPREAD ^ right) & self._mask][left] = rank
        self._lefts = _literal(
            [list(bucket) or None for bucket in buckets], "array<array<int>>"
        )
        bucket_ranks = [
            [None, *bucket.values()] if bucket else None for bucket in buckets
        ]
        self._ranks = _literal(bucket_ranks, "array<array<int>>")

    def rank(self, left: Column, right: Column) -> Column:
        bucket = (left * self._SPREAD).bitwiseXOR(right).bitwiseAND(self._mask)
        return self._ranks[bucket][F.array_position(self._lefts[bucket], left)]


def _literal(value: list, data_type: str) -> Column:
    """Pass a large constant as one JSON string that the optimizer constant-folds into a literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _frequent_words(texts: DataFrame, max_words: int) -> DataFrame:
    """Return the most frequent short words, with a cutoff that keeps at most ``max_words``."""
    partial_counts = map_batches(texts, _count_words, "word string, uses long")
    short_words = partial_counts.filter(F.octet_length("word") <= _MAX_TABLE_WORD_BYTES)
    counts = store(
        short_words.groupBy("word").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    # This log scale buckets 64-bit counts into about 500 levels.
    level = F.floor(8 * F.log2("uses")).alias("level")
    histogram = sorted(counts.groupBy(level).count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in histogram)
    top_levels = [
        row.level for row, size in zip(histogram, cumulative_sizes) if size <= max_words
    ]
    frequent = counts.filter(level.isin(top_levels)).select("word")
    return frequent.repartition(texts.sparkSession.sparkContext.defaultParallelism)


def _count_words(batches: Batches) -> Iterator[Columns]:
    for block in text_slices(batches, _BLOCK_BYTES):
        words, counts = split_words(block["text"])[0].value_counts().flatten()
        yield {"word": words, "uses": counts}


def _look_up_words(table: Broadcast, batches: Batches) -> Iterator[Columns]:
    """Dictionary-encode each block of texts as one row, with the word indices in ``uses``.

    Words found in the lookup table come first, as ``known`` token ids, followed by ``rare`` words.
    """
    for block in text_slices(batches, _BLOCK_BYTES):
        words, doc_offsets = split_words(block["text"])
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.string())
        table_indices = pc.index_in(distinct_words, table.value["word"])
        is_rare = table_indices.is_null().to_numpy(zero_copy_only=False)
        index_map = (
            np.where(
                is_rare, np.cumsum(is_rare) + np.sum(~is_rare), np.cumsum(~is_rare)
            )
            - 1
        )
        list_columns = {
            "doc_ids": block["doc_id"],
            "bounds": doc_offsets,
            "known": table.value["ids"]
            .take(table_indices.drop_null())
            .combine_chunks(),
            "rare": distinct_words.filter(is_rare),
        }
        yield {
            "uses": [
                index_map.astype(np.int32)[dict_encoded.indices.to_numpy()].tobytes()
            ],
            **{
                name: as_lists([0, len(values)], values)
                for name, values in list_columns.items()
            },
        }


def _assemble_token_ids(batches: Batches) -> Iterator[Columns]:
    for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
        dictionary = pa.concat_arrays(
            [block[name].values.cast(_IDS) for name in ("known", "rare")]
        )
        word_tokens = dictionary.take(
            np.frombuffer(block["uses"].as_buffer(), np.int32)
        )
        ids = as_lists(
            word_tokens.offsets.take(block["bounds"].values), word_tokens.values
        )
        yield {"doc_id": block["doc_ids"].values, "ids": ids}


def _apply_merges(initial_ids: Column, rank_map: _RankMap) -> Column:
    """Repeatedly merge all occurrences of the lowest-ranked pair until no merges remain."""

    def make_state(ids: Column, is_final: bool) -> Column:
        return F.struct(ids.alias("ids"), F.lit(is_final).alias("is_final"))

    def merge(ids: Column, ranks: Column, min_rank: Column) -> Column:
        def replace_if_merged(token: Column, pair_rank: Column) -> Column:
            return F.when(pair_rank == min_rank, pair_rank).otherwise(token)

        def collapse_pairs(ranks: Column) -> Column:
            replaced = F.zip_with(ids, ranks, replace_if_merged)
            return F.filter(
                replaced, lambda _, i: ~F.get(ranks, i - 1).eqNullSafe(min_rank)
            )

        first_match = F.array_position(ranks, min_rank).cast("int")
        may_overlap = let(first_match, lambda i: ids[i - 1] == ids[i])
        return let(
            F.when(may_overlap, _without_overlaps(ranks, min_rank)).otherwise(ranks),
            collapse_pairs,
        )

    def run_merge_step(ids: Column) -> Column:
        def next_state(ranks: Column) -> Column:
            return let(
                F.array_min(ranks),
                lambda min_rank: F.when(
                    min_rank.isNull(), make_state(ids, True)
                ).otherwise(make_state(merge(ids, ranks, min_rank), False)),
            )

        return let(
            F.zip_with(ids, F.slice(ids, 2, F.size(ids)), rank_map.rank), next_state
        )

    def iterate(
        max_steps: Column, initial_state: Column, step: Callable[[Column], Column]
    ) -> Column:
        return F.aggregate(
            F.array_repeat(F.lit(0), max_steps),
            initial_state,
            lambda acc, _: F.when(acc["is_final"], acc).otherwise(step(acc)),
        )

    # Every merge shortens the word, so one step per byte is enough. A fold cannot exit early and
    # copies its state at each step, so steps are batched to let finished words skip whole batches.
    def run_step_batch(initial_state: Column) -> Column:
        num_steps = F.least(F.size(initial_state["ids"]) - 1, F.lit(_STEPS_PER_RUN))
        return iterate(
            num_steps, initial_state, lambda acc: let(acc["ids"], run_merge_step)
        )

    num_batches = F.ceil(F.size(initial_ids) / _STEPS_PER_RUN).cast("int")
    return iterate(num_batches, make_state(initial_ids, False), run_step_batch)["ids"]


def _without_overlaps(ranks: Column, min_rank: Column) -> Column:
    """Keep ``min_rank`` only on non-overlapping pairs, left to right, where a token repeats."""
    mask = F.array_join(
        F.transform(ranks, lambda pair_rank: F.when(pair_rank == min_rank, "x")),
        "",
        "-",
    )
    non_overlapping = F.split(F.replace(mask, F.lit("xx"), F.lit("x-")), "")
    return F.transform(non_overlapping, lambda flag: F.when(flag == "x", min_rank))
