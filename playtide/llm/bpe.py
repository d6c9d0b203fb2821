"""BPE encoding and decoding for a DataFrame of documents.

Token ids are stored in ``ids``, a binary column of little-endian unsigned 32-bit integers that a
training data loader can read with ``numpy.frombuffer``. Rows are processed independently, so there
is no shuffle. Only the vocabulary is broadcast, and its size does not depend on the data.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.llm import arrays
from playtide.llm.corpus import select_texts
from playtide.llm.execution import map_texts
from playtide.llm.vocabulary import Vocabulary, load_vocabulary

ID_BYTES = 4

# Each distinct word in a slice is encoded once, so larger slices do less work.
ENCODE_BYTES = 1 << 22


def broadcast_vocabulary(
    spark: SparkSession, path: str | None
) -> Broadcast[Vocabulary]:
    """Load the vocabulary at ``path``, or the default one, and broadcast it to the executors."""
    return spark.sparkContext.broadcast(load_vocabulary(path))


def encode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Encode each text and return ``doc_id``, ``n_tokens`` and ``ids``, with no added tokens or truncation.

    Every input row produces an output row, including duplicates and rows with a null id. A null or
    empty text has no token ids, and a special token's name in a text is encoded as that token. Other
    columns are ignored, and empty input gives empty output.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def encode_slice(rows: pa.RecordBatch) -> Sequence:
        ids, offsets = vocabulary.value.encode(rows["text"])
        return rows["doc_id"], np.diff(offsets), arrays.to_binary_array(ids, offsets)

    return map_texts(
        select_texts(docs),
        encode_slice,
        "doc_id long, n_tokens long, ids binary",
        ENCODE_BYTES,
    )


def decode(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Decode each row's token ids and return ``doc_id``, ``ids`` and ``text``.

    If the vocabulary has no decoder, token names are joined with spaces. Null or empty ids decode to
    an empty text. Unknown ids and a truncated trailing id are skipped, and invalid UTF-8 is replaced
    with U+FFFD. Other columns are ignored, and empty input gives empty output.
    """
    vocabulary = broadcast_vocabulary(encoded.sparkSession, vocabulary_path)

    def decode_slice(rows: pa.RecordBatch) -> Sequence:
        data, offsets = arrays.flatten_bytes(rows["text"])
        return (
            rows["doc_id"],
            rows["text"],
            vocabulary.value.decode(data.view("<u4"), offsets // ID_BYTES),
        )

    complete_ids = F.expr(f"substring(ids, 1, length(ids) - length(ids) % {ID_BYTES})")
    input_df = encoded.select(
        F.col("doc_id").cast("long").alias("doc_id"), complete_ids.alias("text")
    )
    return map_texts(input_df, decode_slice, "doc_id long, ids binary, text string")
