"""Small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

SYLLABLES = "ka lo mi ren sto tha ber ung é ción qua dri vel os in".split()
FUNCTION_WORDS = "the of and to in is that for with".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words: about 30% function words, the rest built from two to four syllables."""
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` words of text with random punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3], k=count)
    return "".join(
        word + separator
        for word, separator in zip(generate_words(rng, count), separators, strict=True)
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Return the text with up to ``n_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(n_replacements):
        words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Build rows with exact duplicates, near-duplicates, shared passages and edge cases that could break a job."""
    rng = random.Random(5)
    originals = [generate_prose(rng, rng.randint(30, 300)) for _ in range(25)]
    passage = generate_prose(rng, 60)
    footer = "Subscribe to the made-up newsletter"
    texts = [
        *originals,
        *originals[:3] * 2,
        *(replace_random_words(rng, originals[n % 4], n % 7) for n in range(30)),
        *(
            f"{generate_prose(rng, n)}{passage}{generate_prose(rng, 40 - n)}\n{footer}"
            for n in range(0, 40, 3)
        ),
        originals[5].upper(),
        originals[6].replace(" ", " \t "),
        f" {footer.upper()}\r\n\n{footer}\nshort\nshort\n",
        *(
            None,
            None,
            "",
            " \t\n\x0b\x0c\r",
            "\n\n",
            "one",
            "ONE",
            "two words",
            "a\x00b \x00",
        ),
        "ka " * 300,
        "x" * 5000,
        "ab cd ef " * 70 + "end",
        "日本語のテキスト。" * 40
        + " İstanbul ΟΔΟΣ e\u0301 no\u00a0break\u2003 😀\x85 it's 12,345",
        "<|startoftext|>a<|endoftext|> <|ENDOFTEXT|> ### $5 & 10% <b>|</b>",
        generate_prose(rng, 30_000) + passage + generate_prose(rng, 500) + passage,
    ]
    rng.shuffle(texts)
    rows: Rows = [(7 * n - 40, text) for n, text in enumerate(texts)]
    boundary_id_rows = [(2**63 - 1, originals[7]), (-(2**63), originals[8])]
    return [
        *rows,
        *boundary_id_rows,
        rows[0],
        rows[1],
        (rows[2][0], None),
        (rows[3][0], "zz"),
        (None, passage),
    ]


def make_templated_pages(count: int, shared: int, own: int) -> list[str]:
    """Build pages with a common prefix of ``shared`` words followed by ``own`` words unique to each page."""
    template = [f"menu{i}" for i in range(shared)]
    return [
        " ".join(template + [f"page{page}-{i}" for i in range(own)])
        for page in range(count)
    ]


def read_document_rows(data_dir: str) -> Rows:
    """Read (doc ID, text) rows from the ``documents`` table in ``data_dir``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "n n_words kept position positions row result spans length offset count rank key line shard "
    "shingles component_id ids license quality_score bucket star size tree leaf root proof n_a groups"
).split()


def make_documents_df(
    spark: SparkSession, rows: Rows, clashing: bool = True
) -> DataFrame:
    """Build a three-partition documents DataFrame with all-null metadata and optional conflicting columns."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    if clashing:
        columns |= {
            name: pa.array(["?"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that the key is unique."""
    rows = df.select("doc_id", *columns).collect()
    by_doc_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(by_doc_id) == len(rows)
    return by_doc_id
