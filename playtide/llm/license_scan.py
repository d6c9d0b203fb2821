"""Detect and locate known license notices in documents, using only built-in Spark functions.

Texts are split into windows with 50% overlap, sized for each template class. A window's MinHash
bands retrieve candidate templates, which are verified by counting their shingles in the window.
Shingles that appear in no template cannot affect that count, so they are dropped. This leaves most
windows empty, so they cost nothing, and makes the rest more similar to their templates.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.llm.corpus import deduplicate_by_id, bind_once, select_texts
from playtide.llm.execution import checkpoint, get_shuffle_partitions
from playtide.llm.license_templates import TEMPLATES
from playtide.operators.frames import create_literal_df

ROWS_PER_BAND = 2

# Broadcast the templates up to this total number of shingles and bands; above it, use a shuffle join.
MAX_BROADCAST_ROWS = 500_000

WINDOW_KEYS = ["doc_id", "width", "stride", "window"]
TEMPLATE_SCHEMA = """template int, license string, shingles array<string>, required array<array<string>>,
                     width int, stride int, bands int"""

# Keep the dot before a nonzero minor version in the token, so that "2.1" never matches "2" or "2.0".
LICENSE_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.(?<=\d\.)(?=\d)(?!0\b))?"

# Suffix that makes a license identifier more specific: a version number, "-only" or "-or-later".
_VERSION_SUFFIX_PATTERN = r"^-(\d+\.\d|only$|or-later$)"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return one row per document and detected license, given (license, notice) ``templates``.

    Words are lowercased runs of letters and digits. A notice matches when a single window contains
    at least ``min_containment`` of its distinct shingles, and those cover every phrase marked as
    ``[[required]]``. A notice with fewer than ``shingle_words`` words is one shingle. An occurrence
    up to 25% longer than the notice always fits in a window, and the false negative rate of banding
    is at most ``miss_probability``. Overlapping matches are scored by words matched minus shingles
    missing, and only the best are kept, including ties. A generic identifier such as ``GPL`` is
    dropped if a more specific one, such as ``GPL-2.0-only``, matches anywhere in the same document.

    Returns ``doc_id``, ``license``, ``containment``, and the word range from ``start_word`` to
    ``end_word`` (exclusive) of the best match, with ties going to the earliest. Texts are scanned in
    full. Null and empty texts produce no rows, and a notice without words never matches. Missing and
    duplicate ids are handled by ``corpus.deduplicate_by_id``. Other columns are ignored, and empty
    input produces empty output.
    """
    template_index = _TemplateIndex(
        docs.sparkSession, templates, shingle_words, min_containment, miss_probability
    )
    windows = checkpoint(
        _find_window_hits(
            select_texts(deduplicate_by_id(docs)), template_index, shingle_words
        )
    )
    candidates = (
        windows.select(*WINDOW_KEYS, _band_keys(F.col("hits.shingle")))
        .join(
            template_index.table("template", _band_keys(F.col("shingles"))), "band_key"
        )
        .select(*WINDOW_KEYS, "template")
        .distinct()
    )
    matched_positions = F.filter(
        "hits", lambda hit: F.array_contains("shingles", hit["shingle"])
    )["position"]
    n_matched = F.size(F.array_intersect("hits.shingle", "shingles"))
    n_shingles = F.size("shingles")
    matches = (
        candidates.join(windows, WINDOW_KEYS)
        .join(
            template_index.table("template", "license", "shingles", "required"),
            "template",
        )
        .filter(
            F.forall(
                "required",
                lambda alternatives: F.arrays_overlap(alternatives, "hits.shingle"),
            )
        )
        .select(
            "doc_id",
            "template",
            F.struct(
                (n_shingles - 2 * n_matched - F.col("width")).alias("misfit"),
                F.array_min(matched_positions).cast("long").alias("start_word"),
                (F.array_max(matched_positions) + F.col("width"))
                .cast("long")
                .alias("end_word"),
                (n_matched / n_shingles).alias("containment"),
                "license",
            ).alias("match"),
        )
        .filter(F.col("match.containment") >= min_containment)
    )
    return _select_best_matches(matches)


def min_bands_required(similarity: float, miss_probability: float) -> int:
    """Return the number of LSH bands needed to stay within ``miss_probability`` at this Jaccard similarity."""
    collision_probability = similarity**ROWS_PER_BAND
    return (
        1
        if collision_probability >= 1
        else math.ceil(math.log(miss_probability) / math.log1p(-collision_probability))
    )


class _TemplateIndex:
    """Shingled templates, grouped into classes by shingle ``width`` and window ``stride``."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[tuple[str, str]],
        shingle_words: int,
        min_containment: float,
        miss_probability: float,
    ):
        notices = create_literal_df(spark, templates, "license string, text string")
        tokenized = notices.select(
            "license", F.transform(F.split("text", r"\[\[|\]\]"), _words).alias("parts")
        )
        classes = defaultdict(list)
        for license_id, parts in tokenized.filter("size(flatten(parts)) > 0").collect():
            words = [word for part in parts for word in part]
            width = min(shingle_words, len(words))
            shingles = [
                " ".join(words[i : i + width]) for i in range(len(words) - width + 1)
            ]
            stride = 2 ** math.ceil(math.log2(len(shingles) + len(words) / 4))
            classes[width, stride].append(
                (
                    license_id,
                    sorted(set(shingles)),
                    _required_shingles(parts, shingles, width),
                )
            )
        rows = []
        for (width, stride), members in classes.items():
            # Worst-case similarity: the smallest template at minimum containment in a full window.
            min_template_size = min(len(shingles) for _, shingles, _ in members)
            max_window_size = min(
                2 * stride,
                len({shingle for _, shingles, _ in members for shingle in shingles}),
            )
            min_overlap = min_containment * min_template_size
            bands = min_bands_required(
                min_overlap / (max_window_size + min_template_size - min_overlap),
                miss_probability,
            )
            rows += [(*member, width, stride, bands) for member in members]
        self._rows = create_literal_df(
            spark, ((n, *row) for n, row in enumerate(rows)), TEMPLATE_SCHEMA
        )
        self.least_width = min((width for width, _ in classes), default=1)
        self._is_small = (
            sum(len(row[1]) + row[-1] for row in rows) <= MAX_BROADCAST_ROWS
        )

    def table(self, *columns: Column | str) -> DataFrame:
        """Return the distinct rows of the given template columns, with a broadcast hint if small enough."""
        rows = self._rows.select(*columns).distinct()
        return F.broadcast(rows) if self._is_small else rows


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(LICENSE_WORD_PATTERN), 0)


def _required_shingles(
    parts: Sequence[Sequence[str]], shingles: list[str], width: int
) -> list[list[str]]:
    """Return groups of shingles such that a match must contain at least one from each group.

    The odd-indexed ``parts`` are the required phrases. A group lists the shingles that cover a whole
    phrase. A phrase longer than one shingle requires every shingle within it.
    """
    required, start = [], 0
    for index, part in enumerate(parts):
        span = min(len(part), width)
        if index % 2 and part:
            offsets = range(start, start + len(part) - span + 1)
            required += [
                shingles[max(offset + span - width, 0) : offset + 1]
                for offset in offsets
            ]
        start += len(part)
    return required


def _find_window_hits(
    texts: DataFrame, template_index: _TemplateIndex, shingle_words: int
) -> DataFrame:
    """Return the ``hits`` of each non-empty window: shingles of its template class and their positions."""

    def build_ngrams(words: Column) -> Column:
        shifted = (
            F.slice(words, n + 1, F.size(words)).alias(f"w{n}")
            for n in range(shingle_words)
        )
        return F.arrays_zip(*shifted)

    def hash_prefix(words: Column) -> Column:
        return F.xxhash64(*(words[n] for n in range(template_index.least_width)))

    # Prefilter on a hash of the leading words, which drops most positions before shingles are built.
    prefix_hashes = F.transform(
        "shingles", lambda shingle: hash_prefix(F.split(shingle, " "))
    )
    ngram = F.array(*(F.col(f"run.w{n}") for n in range(shingle_words)))
    last_window = F.expr("position div stride")
    ngrams = bind_once(_words(F.col("text")), build_ngrams)
    return (
        texts.select("doc_id", F.posexplode(ngrams).alias("position", "run"))
        .join(
            template_index.table("width", F.explode(prefix_hashes).alias("opener")),
            hash_prefix(ngram) == F.col("opener"),
        )
        .withColumn("shingle", F.concat_ws(" ", F.slice(ngram, 1, F.col("width"))))
        .join(
            template_index.table(
                "width", "stride", "bands", F.explode("shingles").alias("shingle")
            ),
            ["width", "shingle"],
        )
        .withColumn("window", F.explode(F.array(last_window - 1, last_window)))
        .select(*WINDOW_KEYS, "bands", F.struct("position", "shingle").alias("hit"))
        .repartition(get_shuffle_partitions(texts), *WINDOW_KEYS)
        .groupBy(*WINDOW_KEYS, "bands")
        .agg(F.collect_list("hit").alias("hits"))
    )


def _band_keys(shingles: Column) -> Column:
    """Generate one ``band_key`` row per band by hashing the template class, band and MinHash values."""

    def min_hash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(shingles, lambda shingle: F.xxhash64(band, F.lit(row), shingle))
        )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            "width", "stride", band, *(min_hash(band, n) for n in range(ROWS_PER_BAND))
        )

    return F.explode(F.transform(F.sequence(F.lit(1), "bands"), hash_band)).alias(
        "band_key"
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep the best matches in each overlapping group, then one per document and license."""

    def is_more_specific(other: Column) -> Column:
        suffix = F.substr(other, F.length("license") + 1)
        return other.startswith(F.col("license")) & suffix.rlike(
            _VERSION_SUFFIX_PATTERN
        )

    window_spec = (
        "PARTITION BY doc_id ORDER BY match.start_word, match.end_word, template"
    )
    prev_max_end = f"max(match.end_word) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        matches.distinct()
        .withColumn("opens", F.expr(f"match.start_word >= {prev_max_end}"))
        .withColumn("stretch", F.expr(f"count_if(opens) OVER ({window_spec})"))
        .withColumn(
            "best", F.expr("min(match.misfit) OVER (PARTITION BY doc_id, stretch)")
        )
        .filter("match.misfit = best")
        .groupBy("doc_id", "match.license")
        .agg(F.min("match").alias("match"))
        .withColumn(
            "all_found", F.expr("collect_list(license) OVER (PARTITION BY doc_id)")
        )
        .filter(~F.exists("all_found", is_more_specific))
        .select(
            "doc_id",
            "license",
            "match.containment",
            "match.start_word",
            "match.end_word",
        )
    )
