"""A common interface to byte-level BPE and SentencePiece tokenizers, exposing token ids and their bytes."""

import json
import os
import re
from abc import ABC, abstractmethod
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from playtide.llm import arrays
from playtide.llm.vocabulary import Vocabulary

SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class SubwordTokenizer(ABC):
    """Base tokenizer. Texts are encoded with a prefix space, and special tokens are treated as plain text."""

    def __init__(self, token_bytes: pa.Array):
        self.spellings = token_bytes
        self.lengths = pc.binary_length(token_bytes).to_numpy().astype(np.int64)
        self.id_type = np.dtype("<u2" if len(token_bytes) <= 1 << 16 else "<u4")

    @abstractmethod
    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids into one byte string per text."""
        data, byte_offsets = arrays.flatten_bytes(self.spellings.take(ids))
        return arrays.to_binary_array(data, byte_offsets[offsets])


class ByteLevelTokenizer(SubwordTokenizer):
    """A byte-level BPE tokenizer loaded from a Hugging Face ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self._vocabulary = Vocabulary(
                json.dumps(json.load(file) | {"added_tokens": []})
            )
        if not self._vocabulary.decodes_bytes:
            raise ValueError(
                f"The tokens of {path} do not stand for the bytes of a text"
            )
        super().__init__(
            arrays.to_binary_array(
                self._vocabulary.spellings, self._vocabulary.spelling_offsets
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._vocabulary.encode(add_prefix_space(texts))


class SentencePieceTokenizer(SubwordTokenizer):
    """A SentencePiece tokenizer. The model adds the prefix space itself."""

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(piece_id) for piece_id in range(model.get_piece_size())
        ]
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(piece_id)
                else piece.replace(SENTENCEPIECE_SPACE, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]
        self._pieces_span_words = any(
            re.search(b"[^ ] ", token) for token in token_bytes
        )
        super().__init__(pa.array(token_bytes, pa.large_binary()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, tokenizing each distinct word separately and only once unless pieces can span words."""
        data, text_offsets = arrays.flatten_bytes(texts)
        is_space = data == ord(" ")
        is_separator = np.zeros(len(data) + 1, bool)
        if not self._pieces_span_words:
            is_separator[1:-1] = is_space[1:] & ~is_space[:-1]
        # A leading or trailing space does not separate two words, so it stays attached to the adjacent word.
        is_separator[text_offsets] = is_separator[text_offsets - 1] = False
        separators = np.flatnonzero(is_separator)
        n_seps_before = np.searchsorted(separators, text_offsets)
        starts = np.insert(
            separators - np.arange(len(separators)),
            n_seps_before,
            text_offsets - n_seps_before,
        )
        words = arrays.to_binary_array(
            data[~is_separator[:-1]], starts
        ).dictionary_encode()
        encoded = self._model.encode(
            words.dictionary.cast(pa.large_string()).to_pylist(), num_threads=1
        )
        counts = np.fromiter(map(len, encoded), np.int64)
        word_idx = words.indices.to_numpy()
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        offsets = arrays.lengths_to_offsets(counts[word_idx])[
            n_seps_before + np.arange(len(text_offsets))
        ]
        return (
            ids[
                arrays.concat_ranges(
                    arrays.lengths_to_offsets(counts)[word_idx], counts[word_idx]
                )
            ],
            offsets,
        )


def load_tokenizer(path: str) -> SubwordTokenizer:
    """Load a tokenizer from a ``.json`` or SentencePiece file, resolving bare names in ``TOKENIZER_DIR``.

    The file only needs to exist on the driver.
    """
    if not os.path.dirname(path):
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(f"Give the folder of {path}, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    return (
        ByteLevelTokenizer(path)
        if path.endswith(".json")
        else SentencePieceTokenizer(path)
    )


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Return the UTF-8 bytes of each text with a space prepended."""
    return pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, b" ")
