"""A store of token ids in ORC files, ordered by document.

ORC writes integer columns run-length encoded, in stripes that tasks read in
parallel.  Row indexes and Bloom filters on ``doc_id`` let a reader skip the stripes
and row groups that hold none of the documents it wants.

Each file has one range of documents and counts its ids from 0.  The store's first
position of a file follows from the files before it, so the texts are encoded in
a single pass and no task waits for another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vigie.llm.tokens import encoded_batches, id_lists

SCHEMA = "part int, doc_id long, part_start long, n_tokens long, tokens array<int>"
STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX_ENTRY = 1000


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending order of doc_id.

    A null text counts as empty.  Rows with equal doc_id are ordered by a hash of
    their texts; null ids come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for rows, encoded in encoded_batches(batches, tokenizer_file, end_id):
            counts = np.array([len(ids) // 4 for ids in encoded], dtype=np.int64)
            ends = position + np.cumsum(counts)
            position = int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [rows.column("part"), rows.column("doc_id"), pa.array(ends - counts), pa.array(counts), id_lists(encoded)],
                names=["part", "doc_id", "part_start", "n_tokens", "tokens"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie")
    ordered = rows.sortWithinPartitions("doc_id", "tie").select(F.spark_partition_id().alias("part"), "doc_id", "text")
    (
        ordered.mapInArrow(encode, SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", str(ROWS_PER_INDEX_ENTRY))
        .option("orc.stripe.size", str(STRIPE_BYTES))
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str, wanted: Column | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of the store; ``start`` counts the ids of all documents before.

    A condition on ``doc_id`` in ``wanted`` is tested against the files' indexes first.
    """
    store = spark.read.schema(SCHEMA).orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, whose number bounds both the window and the broadcast.
    files = store.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    files = files.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    rows = store if wanted is None else store.where(wanted)
    return rows.join(F.broadcast(files), "part").select(
        "doc_id", (F.col("first") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


@F.arrow_udf(LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    offsets, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy(zero_copy_only=False).astype("<u4")
    return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.int64())
