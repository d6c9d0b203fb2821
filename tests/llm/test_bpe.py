"""Tests for the backtracking BPE encoder and the decoder, checked against naive BPE and ``tokenizers``."""

import itertools
import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtide.llm import arrays, backtracking, bpe, queries
from playtide.llm.backtracking import NUM_SYMBOLS, BacktrackingEncoder
from playtide.llm.vocabulary import Vocabulary, default_vocabulary_path, load_vocabulary
from tests.llm.brute_force import sha256

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003'stdaeAÉß×İΣ.,!<|>=19\u0301\u0338",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def both(request):
    path = str(Path(default_vocabulary_path()).with_name(request.param))
    return load_vocabulary(path), Tokenizer.from_file(path)


def assert_tokenizers_match(tokenizer_pair, texts):
    vocabulary, tokenizer = tokenizer_pair
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == expected
    decoded = [
        tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert vocabulary.decode(ids, offsets).to_pylist() == decoded


def apply_merges(symbols: list[int], merges: list[tuple[int, int]]) -> list[int]:
    for token, pair in enumerate(merges, NUM_SYMBOLS):
        i = 0
        while i < len(symbols):
            if tuple(symbols[i : i + 2]) == pair:
                symbols = [*symbols[:i], token, *symbols[i + 2 :]]
            i += 1
    return symbols


@pytest.mark.parametrize("words_in_step", [1, 30, 100])
@pytest.mark.parametrize("seed", range(40))
def test_backtracking_matches_naive_bpe_for_random_merges(
    seed, words_in_step, monkeypatch
):
    monkeypatch.setattr(backtracking, "WORDS_IN_STEP", words_in_step)
    rng = random.Random(seed)
    tokens = [0, 1, 2]
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.choice(tokens[: rng.randint(2, 12)]) for _ in range(2))
        if pair not in merges:
            tokens.append(NUM_SYMBOLS + len(merges))
            merges.append(pair)
    words = [rng.choices([0, 1, 2], [5, 2, 1], k=rng.randint(0, 40)) for _ in range(60)]
    offsets = arrays.lengths_to_offsets(np.array([len(word) for word in words]))
    token_ids, token_offsets = BacktrackingEncoder(merges).encode(
        np.array(sum(words, [])), offsets
    )
    encoded = [
        token_ids[start:end].tolist()
        for start, end in itertools.pairwise(token_offsets)
    ]
    assert encoded == [apply_merges(word, merges) for word in words]


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, max_size=8))
def test_arbitrary_texts_match_reference_tokenizer(both, texts):
    assert_tokenizers_match(both, texts)


def test_long_words_and_latin_characters_match_reference_tokenizer(both):
    rng = random.Random(0)
    letters = [chr(code) for code in range(0x20, 0x250)]
    assert_tokenizers_match(
        both,
        ["a" * 5001, "".join(rng.choices("etaoinshr", k=3000)), "-" * 999, *letters],
    )
    assert_tokenizers_match(
        both, [f"{letter}a {letter} b{letter}." for letter in letters]
    )


def test_long_texts_without_whitespace_match_reference_tokenizer(both):
    rng = random.Random(1)
    long_texts = [
        "".join(rng.choices(letters, k=100_000))
        for letters in ("etaoinshr", "日本語のテキスト")
    ]
    assert_tokenizers_match(both, [*long_texts, "b" + "ha" * 100_000])


def test_edge_case_rows_round_trip_with_byte_level_vocabulary(odd_docs, odd_rows):
    path = str(Path(default_vocabulary_path()).with_name("byte_bpe_50k.json"))
    decoded = (
        bpe.decode(bpe.encode(odd_docs, path), path).select("doc_id", "text").collect()
    )
    assert Counter(map(tuple, decoded)) == Counter(
        (doc_id, text or "") for doc_id, text in odd_rows
    )


def test_query_matches_reference_tokenizer_on_edge_case_rows(
    spark, odd_docs, odd_rows, tmp_path
):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    expected = Counter()
    for doc_id, text in odd_rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[
            doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded)
        ] += 1
    assert (
        Counter(map(tuple, queries.token_round_trip(spark, str(tmp_path)).collect()))
        == expected
    )


def test_decode_skips_null_unknown_and_truncated_ids(spark):
    malformed_ids = np.array([518, 4_000_000_000, 518], "<u4").tobytes() + b"\x01"
    encoded_df = spark.createDataFrame(
        [(1, None), (2, malformed_ids)], "doc_id long, ids binary"
    )
    assert dict(bpe.decode(encoded_df).select("doc_id", "text").collect()) == {
        1: "",
        2: "the</w> the</w>",
    }


def test_rejects_vocabulary_with_unsupported_normalizer():
    spec = json.loads(Path(default_vocabulary_path()).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "NFKC"}
    }
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary(json.dumps(spec))


def test_empty_input_returns_no_rows(no_docs):
    assert bpe.decode(bpe.encode(no_docs)).collect() == []
