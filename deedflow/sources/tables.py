"""Versioned Parquet tables with an append-only commit log.

A table is a folder holding data folders and a ``_commits`` log of small JSON
records.  A full refresh writes a new data folder with Spark and then publishes
one commit record; an incremental append adds a data folder and a record
naming its batch.  The
current table is the latest ``replace`` commit plus the ``append`` commits
after it.  So:

* a failed refresh never touches the current table (its data folder is not
  committed and readers never see it);
* a rerun writes a new version rather than adding rows to the old one;
* nothing is deleted; data is written by Spark as Parquet, and the records go
  through the same Hadoop file system, so the store works wherever Spark writes.

Writers are assumed to be one job at a time per table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def marker_digest(marker: str | None) -> str:
    """A marker's form in file names; ``none`` for a commit without one."""
    return "none" if marker is None else hashlib.sha256(marker.encode("utf-8")).hexdigest()


def conform(df: DataFrame, schema: T.StructType, keys: list[str] | None = None,
            table: str = "table") -> DataFrame:
    """Rows in the table's column order and types; a NULL key value fails the job.

    The check runs inside the write itself (``raise_error``), so a bad row
    aborts the write before anything is committed.
    """
    keys = keys or []
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in keys:
            msg = F.lit(f"NULL value in key column {f.name} of {table}")
            c = F.when(c.isNull(), F.raise_error(msg).cast(f.dataType)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


@dataclass
class WriteResult:
    table: str
    path: str
    rows: int
    committed: bool = True
    metrics: dict | None = None


class TableStore:
    """Tables under one root folder (use a shared folder on a cluster)."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        """``schemas`` gives known tables' schemas, so reads need no schema inference pass."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas or {})

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log_dir(self, name: str) -> str:
        return f"{self._table_dir(name)}/_commits"

    def _fs(self, path: str):
        """The Hadoop file system (and path object) Spark itself reads and writes ``path`` through.

        Commit records are a few hundred bytes and must appear atomically
        (create under a hidden name, then rename), which a Spark write job
        cannot promise; going through Spark's own Hadoop configuration keeps the
        same schemes and credentials as the data files.
        """
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _live_commits(self, name: str) -> list[str]:
        """Names of the latest ``replace`` record and of all after it, oldest first.

        A name holds the commit's time, data folder and marker digest, so one
        listing of the log tells these without opening any record.
        """
        fs, log = self._fs(self._log_dir(name))
        if not fs.exists(log):
            return []
        # The JVM joins the names, as a call for each is slow: the log of a stream holds a record for every batch.
        jvm = self.spark.sparkContext._jvm
        listed = jvm.scala.Predef.genericWrapArray(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(log))).mkString("\n")
        names = sorted(path.rsplit("/", 1)[-1] for path in listed.split("\n"))
        records = [n for n in names if n.endswith(".json")]
        return records[max((i for i, n in enumerate(records) if ".replace-" in n), default=0):]

    def _record(self, name: str, commit: str) -> dict:
        fs, path = self._fs(f"{self._log_dir(name)}/{commit}")
        stream = fs.open(path)
        try:
            java = self.spark.sparkContext._jvm.java.io
            return json.loads(java.BufferedReader(java.InputStreamReader(stream, "UTF-8")).readLine())
        finally:
            stream.close()

    def exists(self, name: str) -> bool:
        return bool(self._live_commits(name))

    def paths(self, name: str) -> list[str]:
        return [f"{self._table_dir(name)}/{commit.split('.')[1]}" for commit in self._live_commits(name)]

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current rows of a table."""
        paths = self.paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        schema = schema if schema is not None else self.schemas.get(name)
        if schema is None:
            return self.spark.read.parquet(*paths)
        # Partition columns come back last; restore the declared column order.
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def has_marker(self, name: str, marker: str) -> bool:
        """Whether a commit with this marker (a batch id) is live."""
        return any(commit.split(".")[2] == marker_digest(marker) for commit in self._live_commits(name))

    def count(self, name: str) -> int:
        """Rows of the current table, as its latest commit recorded them."""
        live = self._live_commits(name)
        return self._record(name, live[-1])["total_rows"] if live else 0

    def state(self, name: str) -> dict:
        """What the job that wrote the current version recorded about it."""
        live = self._live_commits(name)
        return self._record(name, live[0])["state"] or {} if live else {}

    def _commit(self, name: str, kind: str, folder: str, marker: str | None, rows: int, state: dict | None) -> None:
        """Publish a written data folder: write the record under a hidden name, then rename it.

        The rename makes the record appear whole or not at all.
        """
        total = rows + (self.count(name) if kind == "append" else 0)
        record = {"marker": marker, "row_count": rows, "total_rows": total, "state": state}
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        log = self._log_dir(name)
        fs, final = self._fs(f"{log}/{now}.{folder}.{marker_digest(marker)}.json")
        _, staging = self._fs(f"{log}/.{folder}.tmp")
        out = fs.create(staging, False)
        try:
            out.write(bytearray((json.dumps(record) + "\n").encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(staging, final):
            raise IOError(f"could not publish commit {final}")

    def _write(self, name: str, df: DataFrame, kind: str, marker: str | None,
               partition_by: list[str] | None, metrics: dict | None = None,
               state: Callable[[], dict] | None = None) -> WriteResult:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        folder = f"{kind}-{stamp}-{uuid.uuid4().hex[:8]}"
        path = f"{self._table_dir(name)}/{folder}"
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        extra = [c.alias(k) for k, c in (metrics or {}).items()]
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        observed = obs.get
        rows = int(observed["rows"])
        self._commit(name, kind, folder, marker, rows, state() if state else None)
        return WriteResult(name, path, rows, metrics={k: observed[k] for k in (metrics or {})})

    def replace(self, name: str, df: DataFrame, marker: str | None = None,
                partition_by: list[str] | None = None, metrics: dict | None = None,
                state: Callable[[], dict] | None = None) -> WriteResult:
        """Write a new version of the table and make it current only when the write succeeded.

        ``metrics`` are extra aggregate columns observed during the write itself;
        ``state`` is called after the write for facts to record with the version.
        """
        return self._write(name, df, "replace", marker, partition_by, metrics, state)

    def append(self, name: str, df: DataFrame, marker: str) -> WriteResult:
        """Add a batch of rows once: a batch whose marker is already committed is skipped."""
        if self.has_marker(name, marker):
            return WriteResult(name, "", 0, committed=False)
        return self._write(name, df, "append", marker, None)
