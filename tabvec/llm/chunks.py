"""Cutting a corpus into groups of consecutive ids, each small enough for one task's memory."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvec.operators.materialize import materialize

CHUNK_BYTES = 4 << 20
WIDEST_BYTES = 32 << 20
MANY = 1 << 20  # beyond this number, chunks grow up to WIDEST_BYTES


def target_bytes(size: int, partitions: int, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Bytes of text that a chunk should hold, so that every partition has one at least.

    Chunks of a large corpus are larger, so that their first ids stay few: 3 million at 100 TB.
    """
    return max(1, min(max(chunk_bytes, min(size // MANY, WIDEST_BYTES)), math.ceil(size / partitions)))


def chunk_starts(sizes: DataFrame, target: int) -> DataFrame:
    """The first id of every chunk, from ``(id, bytes)`` rows.

    A chunk takes documents until it holds ``target`` bytes, so only one with a text beyond
    the target can exceed twice the target.
    """

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, last = 0, -1
        for batch in batches:
            ends = before + np.cumsum(batch["bytes"].to_numpy(), dtype=np.int64)
            number = np.concatenate([[before], ends[:-1]])[: len(ends)] // target
            new = np.diff(number, prepend=last) != 0
            if len(ends):
                before, last = int(ends[-1]), int(number[-1])
            yield pa.record_batch({"id": batch["id"].filter(pa.array(new))})

    kind = sizes.schema["id"].dataType.simpleString()
    return sizes.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(begin, f"id {kind}")


def ordered_chunks(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int, int]:
    """Return ``(id, text, chunk, opens)`` rows, the corpus size in bytes and the number of chunks.

    Chunk numbers rise with the ids, numbers or texts, so the order of chunks is the order of
    documents; ``opens`` marks the rows with a chunk's first id. Only the first id of each chunk
    passes through the driver. Rows of one id share a chunk; rows without an id are left out,
    null texts become empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id is not null")
    sizes = materialize(docs.select("id", F.octet_length("text").cast("long").alias("bytes")), "text-sizes")
    size = sizes.agg(F.sum("bytes")).first()[0] or 0
    target = target_bytes(size, int(spark.conf.get("spark.sql.shuffle.partitions")), chunk_bytes)
    starts = chunk_starts(sizes, target).toPandas()["id"].drop_duplicates().sort_values().to_numpy()
    shared = spark.sparkContext.broadcast(starts)

    @F.pandas_udf("chunk int, opens boolean")
    def place(ids: pd.Series) -> pd.DataFrame:
        chunk = np.searchsorted(shared.value, ids.to_numpy(), "right") - 1
        return pd.DataFrame({"chunk": chunk.astype(np.int32), "opens": shared.value[chunk] == ids.to_numpy()})

    placed = docs.withColumn("place", place("id")).select("id", "text", "place.chunk", "place.opens")
    return placed, size, max(1, len(starts))
