"""Token ids and token counts of whole texts, by byte-level BPE."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .bpe import prefix_counter, text_encoder
from .rows import list_array, map_batches, texts

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_vocabulary(spark: SparkSession, path: str):
    """The vocabulary file's content, read once here and broadcast: at most a few MB."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=4)
def token_table(content: bytes) -> pa.LargeBinaryArray:
    """The bytes of every token id."""
    return pa.array(text_encoder(content).vocabulary.tokens, pa.large_binary())


def encode(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: the key and ``token_ids``.  Null texts are empty and have none."""
    content = shared_vocabulary(docs.sparkSession, vocabulary_path)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = text_encoder(content.value)
        ids = [np.fromiter(chain.from_iterable(encoder.piece_ids(t)), np.int32) for t in texts(batch.column(1))]
        values = pa.array(np.concatenate([*ids, np.empty(0, np.int32)]), pa.int32())
        return pa.RecordBatch.from_arrays([batch.column(0), list_array(values, [len(x) for x in ids])], [key, "token_ids"])

    return map_batches(docs.select(key, text), convert, f"`{key}` {docs.schema[key].dataType.simpleString()}, token_ids array<int>")


def decode(encoded: DataFrame, vocabulary_path: str, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the token ids stand for, in place of the ids.

    Null ids decode to no bytes.
    """
    content = shared_vocabulary(encoded.sparkSession, vocabulary_path)
    others = [column for column in encoded.columns if column not in (ids, "decoded")]

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column(len(others))
        tokens = token_table(content.value).take(ids.flatten())
        joined = np.frombuffer(tokens.buffers()[2] or b"", np.uint8)
        ends = np.frombuffer(tokens.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum([size or 0 for size in pc.list_value_length(ids).to_pylist()])])]
        decoded = [joined[start:end].tobytes() for start, end in zip(ends, ends[1:])]
        return pa.RecordBatch.from_arrays([*batch.columns[:len(others)], pa.array(decoded, pa.binary())], [*others, "decoded"])

    kinds = ", ".join(f"`{name}` {encoded.schema[name].dataType.simpleString()}" for name in others)
    return map_batches(encoded.select(*others, ids), convert, f"{kinds}, decoded binary")


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = TOKEN_LIMIT,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count of every text and where it reaches ``limit`` tokens.

    Columns: the key, ``n_bytes``, ``n_tokens`` and ``limit_bytes``, the length
    of the text's first ``limit`` tokens: the place to cut it at.  Counts per
    prefix are kept for each piece, so the cut needs no second encoding.  A
    special token's text counts as that one token.  Null texts are empty.
    """
    content = shared_vocabulary(docs.sparkSession, vocabulary_path)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = prefix_counter(content.value)
        rows = [counter.measure(t, limit) for t in texts(batch.column(1))]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                          [key, "n_bytes", "n_tokens", "limit_bytes"])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), convert, f"`{key}` {kind}, n_bytes long, n_tokens long, limit_bytes long")


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    path = tokenizer_path(RANKS_FILE)
    encoded = encode(read_table(spark, sf_dir, "documents"), path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "token_ids")
    return decode(encoded, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count every document's tokens and tell which exceed the limit."""
    counts = token_counts(read_table(spark, sf_dir, "documents"), tokenizer_path(TOKENIZER_FILE))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "limit_bytes")
