"""Pre-tokenization into words that a GPT-2-style byte-level tokenizer encodes independently."""

import string

import numpy as np
import pyarrow as pa

from stridelake.llm.words import Texts, as_binary, byte_set

# Possible UTF-8 lead bytes of a Unicode whitespace character.
_SPACE_LEAD_BYTES = byte_set(bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))

# Lookup tables for ASCII letters and ASCII non-letters.
_LETTERS = byte_set(string.ascii_letters.encode())
_NON_LETTERS = byte_set(bytes(byte for byte in range(0x80) if not _LETTERS[byte]))


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of words and each text's offset into it.

    Splits only where the pre-tokenizer regex is guaranteed to: after a run of ASCII letters, and
    before a word's leading space. A returned word may therefore contain several regex matches.
    """
    texts = Texts.of(column)
    is_split = np.zeros(len(texts.data) + 1, bool)
    is_split[1:-1] = (texts.classes(_LETTERS)[:-1] > 0) & (
        texts.classes(_NON_LETTERS)[1:] > 0
    )
    is_split[:-2] |= (texts.data[:-1] == ord(" ")) & (
        texts.classes(_SPACE_LEAD_BYTES)[1:] == 0
    )
    is_split[texts.offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return as_binary(split_offsets, texts.data), np.searchsorted(
        split_offsets, texts.offsets
    )
