"""Reading corpus tables and passing them through Python tasks as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, which may be any path Spark reads."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def utf8(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes, null read as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def strings(column: pa.ChunkedArray | pa.Array) -> list[str]:
    """A text column as strings, null read as empty."""
    return [x or "" for x in column.to_pylist()]


def map_slices(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]],
               schema: str, rows: int = 500) -> DataFrame:
    """Run a function over a DataFrame's rows, ``rows`` at a time, so that memory stays small.

    ``make`` runs once in each task and returns the function, which may hold
    what is costly to build.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                out = function(batch.slice(start, rows))
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)
