"""Document tokenization and chunking to fit the training sequence length."""

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from stridelake.llm.documents import select_keyed_text
from stridelake.llm.tasks import Batches, Columns, map_batches, text_slices
from stridelake.llm.word_edges import split_words
from stridelake.llm.words import Texts, as_binary, offsets_of, concat_ranges

TOKEN_ID = np.dtype("<u4")

# Size limit of each worker's word cache, and the number of uncached words encoded per call.
_CACHE_BYTES = 2 << 20
_WORDS_PER_CALL = 1000


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and return chunks (doc_id, piece, start, length, ids).

    Only documents longer than ``max_tokens`` are split, and only the first chunk can be partial.
    ``ids`` holds little-endian uint32 values. Special token strings in the input are encoded as
    plain text. ``tokenizer_path`` is read only on the driver.

    An empty or null text yields one chunk containing only ``end_id``, and duplicate rows yield
    duplicate chunks. See the package docstring for how other malformed rows are handled.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    return map_batches(
        select_keyed_text(docs).drop("doc"),
        partial(_tokenize_batches, definition, max_tokens, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_batches(
    definition: Broadcast, max_tokens: int, end_id: int, batches: Batches
) -> Iterator[Columns]:
    for batch in text_slices(batches, 4 << 20):
        ids, offsets = _get_encoder(definition.value).encode(batch["text"])
        num_tokens = np.diff(offsets) + 1
        num_chunks = -(-num_tokens // max_tokens)
        row_idx = np.repeat(np.arange(len(batch)), num_chunks)
        chunk_idx = concat_ranges(np.zeros_like(num_chunks), num_chunks)
        ends = num_tokens[row_idx] - (num_chunks[row_idx] - 1 - chunk_idx) * max_tokens
        starts = np.maximum(ends - max_tokens, 0)
        yield {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": chunk_idx,
            "start": starts,
            "length": ends - starts,
            "ids": as_binary(
                offsets_of(ends - starts), np.insert(ids, offsets[1:], end_id)
            ),
        }


class _TextEncoder:
    """Generic encoder that applies any tokenizer to whole texts."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset into them."""
        encoded = [self._ids([text.as_py()]) for text in column]
        return np.concatenate(encoded), offsets_of([len(ids) for ids in encoded])

    def _ids(self, parts: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID)


class _CachingWordEncoder(_TextEncoder):
    """Byte-level encoder that caches token ids per word and tokenizes only cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        (batch_words, word_offsets), num_cached = split_words(column), len(self._known)
        words = pa.concat_arrays([self._known, batch_words]).dictionary_encode()
        starts = range(num_cached, len(words.dictionary), _WORDS_PER_CALL)
        new_ids = (
            self._ids_per_word(words.dictionary.slice(i, _WORDS_PER_CALL))
            for i in starts
        )
        encoded = pa.concat_arrays([self._known_ids, *new_ids])
        self._remember(words, encoded)
        ids = Texts.of(encoded.take(words.indices[num_cached:]))
        return ids.data.view(TOKEN_ID), ids.offsets[word_offsets] // TOKEN_ID.itemsize

    def _ids_per_word(self, words: pa.Array) -> pa.Array:
        ids = self._ids(
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        token_starts = offsets_of(self._token_bytes[ids])
        return as_binary(np.searchsorted(token_starts, Texts.of(words).offsets), ids)

    def _remember(self, words: pa.DictionaryArray, encoded: pa.Array) -> None:
        """Cache the most frequent words, breaking ties in favour of those already cached."""
        by_frequency = np.argsort(-np.bincount(words.indices.to_numpy()), kind="stable")
        lengths = np.diff(Texts.of(words.dictionary).offsets)
        keep_idx = by_frequency[np.cumsum(lengths[by_frequency]) <= _CACHE_BYTES]
        self._known, self._known_ids = words.dictionary.take(keep_idx), encoded.take(
            keep_idx
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _TextEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return (_CachingWordEncoder if _is_plain_byte_level(tokenizer) else _TextEncoder)(
        tokenizer
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether this is a lossless byte-level BPE that splits only on the standard regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and isinstance(model, BPE)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space or tokenizer.normalizer or model.dropout
        )
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
