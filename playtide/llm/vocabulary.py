"""Batch encoding and decoding with a byte-level BPE vocabulary in the ``tokenizers`` file format."""

import json
import os
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playtide.llm import arrays
from playtide.llm.backtracking import NO_TOKEN, WORD_END, BacktrackingEncoder
from playtide.llm.words import WHITESPACE

DEFAULT_VOCABULARY_FILE = "word_bpe_49k.json"

# ASCII and Latin-1 letters. A run of them is a single word and is unchanged by NFC normalization.
LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"

# The supported preprocessing pipelines. In both, splitting at the boundaries from
# ``_build_word_boundary_table`` leaves the resulting words unchanged.
SPACE_PRESERVING_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
LOWERCASE_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else a code point from U+0100 up."""
    invisible_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


BYTE_ALPHABET = _build_byte_alphabet()
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}


def default_vocabulary_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a vocabulary file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)


def load_vocabulary(path: str | None = None) -> "Vocabulary":
    """Load a vocabulary from a local file. The file only needs to exist on the driver."""
    with open(path or default_vocabulary_path(), encoding="utf-8") as file:
        return _parse_vocabulary(file.read())


@lru_cache(maxsize=2)
def _parse_vocabulary(definition: str) -> "Vocabulary":
    return Vocabulary(definition)


class Vocabulary:
    """Encodes and decodes like the ``tokenizers`` package, without adding or skipping special tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        _require_supported(spec)
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.lower_case_words = _get_preprocessing_steps(spec) == LOWERCASE_WORD_STEPS
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        specials_longest_first = sorted(self.specials, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, specials_longest_first)) or '(?!)'})"
        )
        self.cuts = _build_word_boundary_table("".join(self.specials))

        token_to_id = spec["model"]["vocab"]
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        tokens = BYTE_ALPHABET + [char + self.suffix for char in BYTE_ALPHABET]
        tokens += [left + right for left, right in merges]
        token_to_index = {
            token: index for index, token in reversed(list(enumerate(tokens)))
        }
        self.encoder = BacktrackingEncoder(
            [(token_to_index[left], token_to_index[right]) for left, right in merges]
        )
        self.token_ids = np.array([token_to_id[token] for token in tokens], "<u4")

        # Decoding table: the bytes of token id i are spellings[spelling_offsets[i]:spelling_offsets[i + 1]].
        self.decodes_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | self.specials).items()
        }
        token_bytes = [
            self._spelling(id_to_token[i]) if i in id_to_token else b""
            for i in range(max(id_to_token) + 2)
        ]
        self.spellings, self.spelling_offsets = arrays.flatten_bytes(
            pa.array(token_bytes)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text's ids.

        Texts are split into roughly word-sized chunks, and each distinct chunk is encoded once.
        """
        data, text_offsets = arrays.flatten_bytes(texts)
        is_boundary = np.concatenate(
            [[True], self.cuts[arrays.read_at_byte_offsets(data, ">u2")]]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = arrays.to_binary_array(data, boundaries).dictionary_encode()
        ids, starts, counts = self._encode_chunks(
            chunks.dictionary.cast(pa.large_string())
        )
        chunk_idx = chunks.indices.to_numpy()
        offsets = arrays.lengths_to_offsets(counts[chunk_idx])[
            np.searchsorted(boundaries, text_offsets)
        ]
        return ids[arrays.concat_ranges(starts[chunk_idx], counts[chunk_idx])], offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each ``ids[offsets[i]:offsets[i + 1]]`` to text. Unknown ids are skipped."""
        ids = np.minimum(ids, len(self.spelling_offsets) - 2)
        lengths = np.diff(self.spelling_offsets)[ids]
        data = self.spellings[arrays.concat_ranges(self.spelling_offsets[ids], lengths)]
        texts = arrays.to_binary_array(
            data, arrays.lengths_to_offsets(lengths)[offsets]
        ).to_pylist()
        prefix_length = 0 if self.decodes_bytes else len(" ")
        return pa.array(
            [text[prefix_length:].decode(errors="replace") for text in texts],
            pa.string(),
        )

    def _spelling(self, token: str) -> bytes:
        """Return a token's decoded bytes, or the token with a leading space if there is no decoder."""
        if not self.decodes_bytes:
            return f" {token}".encode()
        return (
            _chars_to_bytes(token)
            if _CHAR_TO_BYTE.keys() >= set(map(ord, token))
            else token.encode()
        )

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids, and each chunk's start offset and token count within them."""
        words = pc.ascii_ltrim_whitespace(chunks) if self.lower_case_words else chunks
        is_latin = pc.match_substring_regex(words, f"^ ?[{LATIN_LETTERS}]+$")
        latin_words = words.filter(is_latin)
        latin_words = (
            pc.utf8_lower(latin_words) if self.lower_case_words else latin_words
        )
        fallback_chunks = [
            self._words(chunk)
            for chunk in chunks.filter(pc.invert(is_latin)).to_pylist()
        ]
        fallback_words = [word for chunk in fallback_chunks for word in chunk]

        # Encode each special token as an arbitrary one-byte placeholder, then overwrite it with its id.
        fallback_bytes = pa.array(
            [b"." if isinstance(word, int) else word for word in fallback_words],
            pa.large_binary(),
        )
        special_ids = np.array(
            [word if isinstance(word, int) else NO_TOKEN for word in fallback_words],
            np.int64,
        )
        ids, offsets = self._encode_words(
            pa.concat_arrays([latin_words.cast(pa.large_binary()), fallback_bytes])
        )
        ids[offsets[len(latin_words) : -1][special_ids != NO_TOKEN]] = special_ids[
            special_ids != NO_TOKEN
        ]

        words_per_chunk = np.concatenate(
            [
                np.ones(len(latin_words), int),
                np.fromiter(map(len, fallback_chunks), int),
            ]
        )
        offsets = offsets[arrays.lengths_to_offsets(words_per_chunk)]
        is_latin = is_latin.to_numpy(zero_copy_only=False)
        encoded_idx = (
            np.where(
                is_latin, np.cumsum(is_latin), len(latin_words) + np.cumsum(~is_latin)
            )
            - 1
        )
        return ids, offsets[encoded_idx], np.diff(offsets)[encoded_idx]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_bytes(words)
        symbols = data.astype(np.int16)
        if self.suffix:
            symbols[offsets[1:] - 1] += WORD_END
        tokens, token_offsets = self.encoder.encode(symbols, offsets)
        return self.token_ids[tokens], token_offsets

    def _words(self, chunk: str) -> list[bytes | int]:
        """Split a chunk into words using the vocabulary's normalizer and pre-tokenizer.

        Special tokens are returned as their ids.
        """
        words: list[bytes | int] = []
        for part in self.special_pattern.split(chunk):
            if part in self.specials:
                words.append(self.specials[part])
                continue
            normalized = (
                self.normalizer.normalize_str(part) if self.lower_case_words else part
            )
            words += [
                _chars_to_bytes(word)
                for word, _ in self.splitter.pre_tokenize_str(normalized)
            ]
        return words


def _chars_to_bytes(chars: str) -> bytes:
    return chars.translate(_CHAR_TO_BYTE).encode("latin-1")


def _build_word_boundary_table(special_characters: str) -> np.ndarray:
    """Build a lookup table of the byte pairs that are a word boundary regardless of context."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(WHITESPACE.encode())] = True
    whitespace_last_bytes = [
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    ]
    is_boundary[whitespace_last_bytes] = False
    punctuation = "".join(set(string.punctuation) - set(special_characters) - {"'"})
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(punctuation.encode()))
    ] = True
    return is_boundary.ravel()


def _get_preprocessing_steps(spec: dict) -> list[dict]:
    steps = []
    for stage, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        steps += spec[stage].get(steps_key, [spec[stage]]) if spec[stage] else []
    return [{key: step[key] for key in step if key != "trim_offsets"} for step in steps]


def _require_supported(spec: dict) -> None:
    model = spec["model"]
    special_tokens = spec["added_tokens"]
    unsupported = {
        "its model": model.get("type", "BPE") != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "its normalizer or splitter": _get_preprocessing_steps(spec)
        not in (SPACE_PRESERVING_STEPS, LOWERCASE_WORD_STEPS),
        "its decoder": spec["decoder"] is not None
        and spec["decoder"]["type"] != "ByteLevel",
        "its special tokens": any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or (token["normalized"] and spec["normalizer"] is not None)
            or re.search(r"\s", token["content"])
            for token in special_tokens
        ),
    }
    if reasons := [
        reason for reason, is_unsupported in unsupported.items() if is_unsupported
    ]:
        raise ValueError(
            f"This vocabulary is not supported because of {' and '.join(reasons)}"
        )
