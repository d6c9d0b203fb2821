"""Vectorized word tokenization and hashing for batches of text, with no per-word Python objects."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from playtide.llm import arrays

# Word delimiters: space and the control characters from tab to carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A low estimate for prose, used only to size shuffles.
BYTES_PER_WORD = 5

_LANE_BYTES = 8
_LONG_WORD_BYTES = 4 * _LANE_BYTES
_LANE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_LANE_BYTES + 1)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ``WHITESPACE`` bytes. These never occur inside a multi-byte UTF-8 character."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return (data >= ord(first)) & (data <= ord(last))


class TokenizedTexts:
    """The whitespace-delimited words of a batch of texts, in order. Null texts have no words.

    ``starts`` and ``ends`` are offsets into ``data``, the concatenated UTF-8 bytes of all texts. Text
    ``i`` starts at byte ``text_offsets[i]`` and has ``counts[i]`` words, starting at word ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array, *, fold_case: bool = False):
        data, self.text_offsets = arrays.flatten_bytes(texts)
        self.data = (
            data | (is_between(data, "A", "Z").view(np.uint8) << 5)
            if fold_case
            else data
        )
        is_word_byte = ~is_whitespace(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.owners(self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return arrays.concat_ranges(0, self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.counts, self.counts) - self.position

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        lanes = arrays.read_at_byte_offsets(self.data, "<u8")
        lengths = self.ends - self.starts
        hashes = arrays.mix64(
            lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
        )
        pending = np.flatnonzero(lengths > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
            remaining_bytes = lengths[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
            )
            hashes[pending] = arrays.mix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > _LANE_BYTES]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return arrays.mix64(hashes + lengths.view(np.uint64))
