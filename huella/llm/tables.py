"""Reading, storing and mapping the tables that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from huella.session import checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path for ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Executors lost later cost nothing that is already stored.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_per_id(rows: DataFrame, id_column: str) -> DataFrame:
    """``rows`` with a non-null id, one for each: rows that repeat an id count as
    one, with the least values (null first, in column order) among theirs."""
    rows = rows.filter(F.col(id_column).isNotNull())
    if rows.groupBy(id_column).count().filter("count > 1").isEmpty():
        return rows
    others = [c for c in rows.columns if c != id_column]
    least = rows.groupBy(id_column).agg(F.min(F.struct(*others)).alias("least"))
    return least.select(id_column, "least.*").select(rows.columns)


def documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` (long) and ``text`` (UTF-8 bytes), one row for each id.

    A null text is empty. Rows with a null id have no identity to report and
    take no part. Rows that repeat an id are one document, whose text is the
    least of theirs in byte order.
    """
    return one_per_id(docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text")), "doc_id")


def map_rows(df: DataFrame, rows_of: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Call ``rows_of(*columns)`` for each row of ``df``; it returns output rows.

    Rows travel as Arrow batches; output is passed on in pieces of bounded
    size, so one long text does not hold back its whole batch.
    """
    return map_tasks(df, lambda rows: (out for row in rows for out in rows_of(*row)), schema)


def map_tasks(df: DataFrame, rows_of: Callable[[Iterator[tuple]], Iterable[tuple]],
              schema: str) -> DataFrame:
    """Like :func:`map_rows`, with one call for all rows of a task."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for row in rows_of(_rows(batches)):
            waiting.append(row)
            if len(waiting) == 1024:
                yield _batch(waiting, arrow)
                waiting = []
        if waiting:
            yield _batch(waiting, arrow)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(columns, schema.types, strict=True)],
        schema=schema)


def map_arrays(df: DataFrame, arrays_of: Callable[[Iterator[tuple]], Iterable[tuple]],
               schema: str) -> DataFrame:
    """Like :func:`map_tasks`, where each output is a tuple of NumPy arrays: one
    for each column, holding any number of rows. Unsigned 64-bit numbers become
    the longs with the same bits."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def joined(waiting: list[tuple]) -> pa.RecordBatch:
        columns = map(np.concatenate, zip(*waiting, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, kind)
             for values, kind in zip(columns, arrow.types, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        held = 0
        for arrays in arrays_of(_rows(batches)):
            waiting.append(arrays)
            held += len(arrays[0])
            if held >= 100_000:
                yield joined(waiting)
                waiting, held = [], 0
        if waiting:
            yield joined(waiting)

    return df.mapInArrow(run, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def packed(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with each text compressed, to be moved between tasks;
    :func:`unpacked` gives its bytes back."""
    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        codec = zstandard.ZstdCompressor(level=1)
        return ((doc_id, codec.compress(text)) for doc_id, text in rows)

    return map_tasks(texts.select("doc_id", "text"), pack, "doc_id long, text binary")


def unpacked(text: bytes) -> bytes:
    """The bytes of a text that :func:`packed` compressed."""
    return _UNPACK.decompress(text)


_UNPACK = zstandard.ZstdDecompressor()
