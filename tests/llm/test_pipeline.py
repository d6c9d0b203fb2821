"""Tests for each stage of the corpus pipeline."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playtide.llm.vocabulary import default_vocabulary_path
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    make_documents_df,
    generate_prose,
)


def retains_enough_text(remaining, original):
    return bool(brute_force.split_words(remaining)) and 5 * len(
        remaining.encode()
    ) > len(original.encode())


def expected_rows_after_line_dedup(rows):
    texts = brute_force.deduplicate_documents(rows)
    deduplicated = brute_force.line_dedup(rows)
    return [
        (n, remaining)
        for n, (*_, remaining) in deduplicated.items()
        if retains_enough_text(remaining, texts[n])
    ]


def expected_words_after_substring_dedup(rows):
    texts = brute_force.deduplicate_documents(rows)
    deduplicated = brute_force.substring_dedup(rows)
    return {
        n: words
        for n, (*_, words) in deduplicated.items()
        if retains_enough_text(" ".join(words), texts[n])
    }


@pytest.fixture(scope="module")
def finished(spark, odd_docs, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("pipeline")
    odd_docs.write.parquet(str(data_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return data_dir


def test_each_stage_processes_full_output_of_previous_stage(
    spark, finished, odd_docs, odd_rows
):
    *cleaned_dfs, packed_df = (
        spark.read.parquet(f"{finished}/out/{name}/attempt-0000")
        for name, _ in corpus_pipeline.STAGES
    )
    for df in cleaned_dfs:
        assert df.dtypes == odd_docs.dtypes
        assert df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
            ("?",) * len(CONFLICTING_COLUMNS)
        ]
    assert cleaned_dfs[-1].filter("NOT n_chars <=> length(text)").isEmpty()
    quality_rows, line_rows, jaccard_rows, substring_rows = (
        list(map(tuple, df.select("doc_id", "text").collect())) for df in cleaned_dfs
    )
    assert set(quality_rows) < set(odd_rows)
    assert len(quality_rows) > 0.8 * len(odd_rows)
    assert all(
        brute_force.split_words(text) and text != "ka " * 300
        for _, text in quality_rows
    )
    assert sorted(line_rows) == expected_rows_after_line_dedup(quality_rows)
    roots = {root for _, root in brute_force.jaccard_groups(line_rows).values()}
    assert sorted(jaccard_rows) == sorted(row for row in line_rows if row[0] in roots)
    assert {
        n: brute_force.split_words(text) for n, text in substring_rows
    } == expected_words_after_substring_dedup(jaccard_rows)
    assert packed_df.filter("piece = 0 AND length = 1").isEmpty()
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    token_bytes = b"".join(
        row.ids for row in packed_df.orderBy("doc_id", "piece").collect()
    )
    assert np.frombuffer(token_bytes, "<u4").tolist() == [
        token
        for _, text in sorted(substring_rows)
        for token in [*tokenizer.encode(text).ids, 1]
    ]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, finished, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("This stage had finished")

    stages = [(name, fail_if_called) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*stages, ("last", lambda _, docs, __: docs.limit(1))],
    )
    (finished / "out/last/attempt-0000").mkdir(parents=True)
    assert corpus_pipeline.run(spark, str(finished), str(finished / "out")).count() == 1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:4])
def test_dedup_stages_handle_unfiltered_edge_case_rows(
    spark, odd_docs, odd_rows, name, stage
):
    doc_ids = [row.doc_id for row in stage(spark, odd_docs, "").collect()]
    expected = {
        "line_dedup": dict(expected_rows_after_line_dedup(odd_rows)),
        "jaccard_join": {
            root for _, root in brute_force.jaccard_groups(odd_rows).values()
        },
        "substring_dedup": expected_words_after_substring_dedup(odd_rows),
    }
    assert sorted(doc_ids) == sorted(expected[name])


def test_packing_handles_null_texts_duplicate_ids_and_long_text(
    spark, odd_docs, odd_rows
):
    packed_df = corpus_pipeline.pack_sequences(spark, odd_docs, "")
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == {
        n: len(tokenizer.encode(text).ids) + 1
        for n, text in brute_force.deduplicate_documents(odd_rows).items()
    }


def test_keeps_one_document_per_near_duplicate_cluster_regardless_of_line_length(
    spark, tmp_path
):
    rng = random.Random(9)
    footer = "\nSubscribe to the made-up newsletter"

    def make_wrapped_text(words_per_line):
        words = generate_prose(rng, 400).split()
        return " \n".join(
            " ".join(words[i : i + words_per_line])
            for i in range(0, len(words), words_per_line)
        )

    originals = [
        make_wrapped_text(words_per_line) for words_per_line in (10, 25, 100, 400)
    ]
    unique = [generate_prose(rng, 12 + 10 * n) + footer for n in range(20)]
    duplicates = [
        replace_random_words(rng, original, n % 3)
        for original in originals
        for n in range(15)
    ]
    make_documents_df(
        spark, list(enumerate(originals + unique + duplicates))
    ).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(row.doc_id for row in packed_df.collect()) == list(
        range(len(originals) + len(unique))
    )


def test_resume_rejects_checkpoints_from_different_or_unknown_input(
    spark, finished, tiny_data, tmp_path
):
    with pytest.raises(corpus_pipeline.InputMismatchError, match="not of"):
        corpus_pipeline.run(spark, tiny_data, str(finished / "out"))
    (tmp_path / "line_dedup/attempt-0000").mkdir(parents=True)
    with pytest.raises(corpus_pipeline.InputMismatchError, match="does not say"):
        corpus_pipeline.run(spark, tiny_data, str(tmp_path))


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
