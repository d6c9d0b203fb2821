"""Rule-based quality filtering: thresholds compiled into a single projection of built-in functions.

Rows are evaluated independently, so the plan is a scan and a projection, with no shuffle or Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm.corpus import bind_once, select_texts
from playtide.llm.stop_words import STOP_WORDS
from playtide.llm.words import WHITESPACE, WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count or, if ``per`` is set, on that count as a percentage of ``per``.

    Ratios are unreliable for short texts, so a rule applies only to texts with at least ``min_words`` words.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    min_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        """Check whether a struct of counts violates the rule. Cross-multiplies to avoid rounding errors."""
        numerator = counts[self.count]
        denominator = F.lit(1)
        if self.per:
            numerator = numerator * 100
            denominator = counts[self.per]
        out_of_bounds = F.lit(False)
        if self.at_least is not None:
            out_of_bounds |= numerator < denominator * self.at_least
        if self.at_most is not None:
            out_of_bounds |= numerator > denominator * self.at_most
        return out_of_bounds & (counts["n_words"] >= self.min_words)


BASE_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repetitive", "n_repeat_words", per="n_words", at_most=30),
)

RULES = (
    Rule("word_length", "word_chars", per="n_words", at_least=200, at_most=1500),
    Rule("symbols", "n_symbols", per="n_words", at_most=20),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=3, min_words=50),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=50),
    Rule("short_lines", "n_lines", per="n_words", at_most=50),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_rules: Sequence[Rule] = BASE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute counts over each full text and evaluate the quality rules against them.

    Returns ``doc_id``, the counts below, ``failed_rules`` (rule names), ``base_failed`` (any of
    ``base_rules`` failed) and ``kept`` (all rules passed).

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``
    - ``n_stop_words``: words found in ``stop_words``; pass a custom list for other languages
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence

    Returns one row per input row, including duplicates and rows with a null id. A null or empty text
    has all-zero counts and fails ``too_short``. Other columns are ignored. Empty input produces
    empty output.
    """

    def evaluate_rules(counts: Column) -> Column:
        failed_rules = _failed_rule_names((*base_rules, *rules), counts)
        return (
            counts.withField("failed_rules", failed_rules)
            .withField(
                "base_failed", F.size(_failed_rule_names(base_rules, counts)) > 0
            )
            .withField("kept", F.size(failed_rules) == 0)
        )

    # Use inline instead of selecting the fields, so a downstream filter does not recompute the struct.
    result = bind_once(_compute_text_counts(F.col("text"), stop_words), evaluate_rules)
    return select_texts(docs).select("doc_id", F.inline(F.array(result)))


def _failed_rule_names(rules: Sequence[Rule], counts: Column) -> Column:
    names = F.array(*(F.when(rule.is_broken(counts), rule.name) for rule in rules))
    return F.array_compact(names.cast("array<string>"))


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(list(stop_words)))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words_and_lines = F.array(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        F.filter(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != ""
        ),
    )
    return bind_once(words_and_lines, lambda parts: build_counts(parts[0], parts[1]))


def _count_repeated_words(words: Column) -> Column:
    def count_covered(ngrams: Column) -> Column:
        # Most texts have no repeated n-gram, and a hash-based distinct check lets them skip the sort.
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats, bind_once(_find_repeated_starts(ngrams), _count_covered_words)
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, bind_once(ngrams, count_covered)
    ).otherwise(0)


def _find_repeated_starts(ngrams: Column) -> Column:
    def keep_adjacent_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda entry, i: (entry["words"] == F.get(sorted_ngrams, i - 1)["words"])
            | (entry["words"] == F.get(sorted_ngrams, i + 1)["words"]),
        )

    indexed_ngrams = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start"))
    )
    return F.sort_array(
        bind_once(F.sort_array(indexed_ngrams), keep_adjacent_duplicates)["start"]
    )


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
