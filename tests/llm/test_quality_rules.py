"""Tests for quality rule thresholds and the text statistics they apply to."""

import random
import re
from collections import Counter

from playtide.llm import queries
from playtide.llm.quality_rules import Rule, apply_rules
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    generate_prose,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_numbered_words(count: int, prefix: str = "word") -> list[str]:
    return [f"{prefix}{n}" for n in range(count)]


def test_counts_match_brute_force_for_every_edge_case_row(odd_docs, odd_rows):
    actual = Counter(
        map(tuple, apply_rules(odd_docs).select("doc_id", *COUNT_COLUMNS).collect())
    )
    assert actual == Counter(
        (doc_id, *brute_force.compute_rule_counts(text)) for doc_id, text in odd_rows
    )


def test_query_computes_counts_and_applies_base_rules(spark, tiny_data, tiny_rows):
    actual = collect_by_doc_id(
        queries.quality_rule_verdicts(spark, tiny_data),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
    )
    assert len(actual) == len(tiny_rows)
    for doc_id, text in tiny_rows:
        counts = brute_force.compute_rule_counts(text)
        base_failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        assert actual[doc_id][:-1] == (*counts, base_failed)
        assert not (base_failed and actual[doc_id][-1])


def test_each_rule_flags_violations_and_bounds_are_inclusive(spark):
    rng = random.Random(1)
    phrase = ["the", "of", *make_numbered_words(13, "again")]
    line = "the " + " ".join(make_numbered_words(4))
    cases = [
        (generate_prose(rng, 200), []),
        (" ".join(make_numbered_words(20)), []),
        (" ".join(make_numbered_words(19)), ["too_short"]),
        (None, ["too_short"]),
        (" ".join(phrase + make_numbered_words(70) + phrase), []),
        (" ".join(phrase + make_numbered_words(69) + phrase), ["repetitive"]),
        (" ".join(make_numbered_words(25, "x" * 20)), ["word_length"]),
        (" ".join(make_numbered_words(25)) + "#" * 5, []),
        (" ".join(make_numbered_words(25)) + "#" * 6, ["symbols"]),
        (" ".join(make_numbered_words(49)), []),
        (" ".join(make_numbered_words(50)), ["stop_words"]),
        (" ".join(generate_words(rng, 200)) + f"\n{line}" * 4, ["duplicate_lines"]),
        ("\n".join(make_numbered_words(30)), ["short_lines"]),
    ]
    docs = make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    expected = {
        n: (failed_rules, not failed_rules) for n, (_, failed_rules) in enumerate(cases)
    }
    assert collect_by_doc_id(apply_rules(docs), "failed_rules", "kept") == expected


def test_custom_rules_replace_defaults(spark):
    docs = make_documents_df(spark, [(1, "ka lo ka"), (2, "lo mi")])
    result_df = apply_rules(
        docs, [Rule("no_ka", "n_stop_words", at_least=1)], (), ["ka"]
    )
    assert collect_by_doc_id(result_df, "n_stop_words", "kept") == {
        1: (2, True),
        2: (0, False),
    }


def test_empty_input_returns_no_rows(no_docs):
    assert apply_rules(no_docs).isEmpty()


def test_plan_has_no_shuffle_or_python_udfs_and_tokenizes_once(
    spark, tiny_data, plan_of
):
    plan = plan_of(queries.quality_rule_verdicts(spark, tiny_data).where("kept"))
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count(r"[^\x20\x09-\x0D]+") == 1
