"""Checking CSV files of sales before they are loaded: malformed records, missing columns, repeated files."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.schemas import SOURCE_HEADERS
from deedflow.session import materialize

COUNTS = "records long, short_records long, long_records long, missing_columns array<string>, unknown_columns int"


def audit_body(body: str) -> tuple[int, int, int, list[str], int]:
    """Records, short and long ones, missing source columns and the number of unknown or repeated header fields.

    The first record is the header.  Blank lines are no records; a body without
    any record lacks all columns.
    """
    csv.field_size_limit(2**31 - 1)
    records = (r for r in csv.reader(io.StringIO(body.removeprefix("\ufeff"), newline="")) if r)
    header = next(records, [])
    found = [name for i, name in enumerate(header) if name in SOURCE_HEADERS and name not in header[:i]]
    total = short = long = 0
    for record in records:
        total += 1
        short += len(record) < len(header)
        long += len(record) > len(header)
    return total, short, long, [name for name in SOURCE_HEADERS if name not in found], len(header) - len(found)


def landing_audit(files: DataFrame) -> DataFrame:
    """One row per file: its record counts, header faults and the earlier file with the same body, if any.

    ``files``: file_name (unique), landed_at and body.  Spark's CSV reader fits
    each record to a schema, so field counts are taken by Python's; both split
    records alike.  Bodies are read once and compared by a 256-bit digest.
    """
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 3 + [pa.list_(pa.string()), pa.int32()]
        for batch in batches:
            counts = zip(*(audit_body(body.as_py() or "") for body in batch.column("body")))
            kept = [name for name in batch.schema.names if name != "body"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(c, t) for c, t in zip(counts, types))],
                                             [*kept, *(field.split()[0] for field in COUNTS.split(", "))])

    named = files.select("file_name", "landed_at", F.sha2("body", 256).alias("digest"), "body")
    audits = materialize(named.mapInArrow(audit, f"file_name string, landed_at timestamp, digest string, {COUNTS}"), "landing-audit")
    first = audits.groupBy("digest").agg(F.min(F.struct("landed_at", "file_name")).alias("first"))
    original = F.col("first.file_name")
    return audits.join(first, "digest").select(
        "file_name", *(field.split()[0] for field in COUNTS.split(", ")), F.when(original != F.col("file_name"), original).alias("copy_of"))
