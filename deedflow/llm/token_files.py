"""Token ids in Arrow files of equal-length sequences, for training loaders.

A file holds record batches with a fixed-size list of ids and one of mask bits
for each sequence, so that a memory-mapped file gives any sequence without
reading or copying the others.  Two further columns name the documents that
end in a sequence and where, so a file can be taken apart again by itself.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.llm.chunks import KEPT_CHARS, pieces, split_special
from deedflow.llm.tables import read_table
from deedflow.session import materialize, work_root

MANIFEST = "part int, file string, n_documents long, n_tokens long"


class Encoder:
    """Encodes texts with the ``tokenizers`` library, looking up pieces that it has encoded before."""

    def __init__(self, tokenizer_json: str, kept: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        added = self.tokenizer.get_added_tokens_decoder().items()
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.special = split_special([token.content for _, token in added])
        self.ids = {token.content: self.pack([i]) for i, token in added}
        self.kept, self.pieces = kept, {}

    def pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text, packed; special tokens written in it become their own ids."""
        known, out = self.pieces, []
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                out.append(self.ids[part])
                continue
            found = pieces(part)
            new = list(set(found).difference(known))
            if new:
                coded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
                known.update(zip(new, (self.pack(c.ids) for c in coded)))
            out.extend(map(known.__getitem__, found))
            # The pieces met first are mostly the frequent ones; later ones stay only while there is room.
            for p in new if len(known) > self.kept else [p for p in new if len(p) > KEPT_CHARS]:
                del known[p]
        return b"".join(out)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this Python worker: tasks that it runs one after another share the pieces met so far."""
    return Encoder(tokenizer_json)


class SequenceWriter:
    """Writes documents' ids one after another into one file of equal-length sequences."""

    def __init__(self, uri: str, dtype: np.dtype, length: int, sequences: int = 256):
        fs, path = pa.fs.FileSystem.from_uri(uri)
        fs.create_dir(os.path.dirname(path), recursive=True)
        self.dtype, self.length, self.batch = dtype, length, sequences * length
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length)),
            ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32()))])
        self.sink = fs.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting, self.docs, self.ends = bytearray(), [], []
        self.n_documents = self.n_tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.waiting += ids
        self.docs.append(doc_id)
        self.ends.append(len(self.waiting) // self.dtype.itemsize)
        self.n_documents += 1
        self.n_tokens += len(ids) // self.dtype.itemsize
        while len(self.waiting) >= self.batch * self.dtype.itemsize:
            self.flush(self.batch)

    def flush(self, tokens: int) -> None:
        """Write the first ``tokens`` waiting ids, the last sequence filled up with masked zeros."""
        rows = -(-tokens // self.length)
        ids = np.zeros(rows * self.length, self.dtype)
        ids[:tokens] = np.frombuffer(self.waiting, self.dtype, tokens)
        done = int(np.searchsorted(self.ends, tokens, "right"))
        ends = np.array(self.ends[:done], np.int64)
        row = np.maximum(ends - 1, 0) // self.length  # a document ends in the sequence of its last id
        starts = pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32())
        self.writer.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < tokens), self.length),
            pa.ListArray.from_arrays(starts, pa.array(self.docs[:done], pa.int64())),
            pa.ListArray.from_arrays(starts, pa.array(ends - row * self.length, pa.int32())),
        ], schema=self.schema))
        self.docs, self.ends = self.docs[done:], [e - tokens for e in self.ends[done:]]
        del self.waiting[: tokens * self.dtype.itemsize]

    def close(self) -> None:
        if self.waiting:
            self.flush(len(self.waiting) // self.dtype.itemsize)
        self.writer.close()
        self.sink.close()


def read_documents(uri: str) -> Iterator[tuple[int | None, list[np.ndarray]]]:
    """Each document of a file, with its ids as views of the sequences that it runs through."""
    fs, path = pa.fs.FileSystem.from_uri(uri)
    local = isinstance(fs, pa.fs.LocalFileSystem)
    with pa.memory_map(path) if local else fs.open_input_file(path) as source:
        reader, parts = pa.ipc.open_file(source), []
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            length = batch.schema.field("ids").type.list_size
            ids = batch.column("ids").flatten().to_numpy()
            used, at = batch.column("mask").flatten().true_count, 0
            docs, ends = batch.column("doc_ids"), batch.column("doc_ends")
            rows = np.repeat(np.arange(batch.num_rows), np.diff(docs.offsets.to_numpy()))
            for doc, end in zip(docs.flatten().to_pylist(), rows * length + ends.flatten().to_numpy()):
                yield doc, [*parts, ids[at:end]]
                parts, at = [], end
            if at < used:
                parts.append(ids[at:used].copy())


def write_token_files(docs: DataFrame, tokenizer_path: str, uri: str, length: int = 2048,
                      end_id: int = 0) -> DataFrame:
    """Encode documents in ascending ``doc_id`` order into files under ``uri``; return the manifest.

    The manifest has one row per file: its place in the order, name, documents
    and tokens.  ``uri`` is a folder that every executor reaches.  A task that
    runs again writes a file of another name, and the manifest lists only files
    of tasks that succeeded.  ``end_id`` closes each document; a null text is
    an empty document, a null ``doc_id`` comes first, rows of equal ``doc_id``
    stay neighbours, and an empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = shared_encoder(spec.value), None
        part = TaskContext.get().partitionId()
        name = f"{uri}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}.arrow"
        end = encoder.pack([end_id])
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                writer = writer or SequenceWriter(name, encoder.dtype, length)
                writer.add(doc_id, encoder.encode(text.as_py() or "") + end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "file": [name],
                "n_documents": [writer.n_documents], "n_tokens": [writer.n_tokens]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    return materialize(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the files: its first id's place among all ids, its length and checksum.

    ``ids_crc32`` is taken over the ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                for doc, parts in read_documents(name):
                    crc, n = 0, 0
                    for part in parts:
                        crc, n = zlib.crc32(part.astype("<u4").tobytes(), crc), n + len(part)
                    rows.append((doc, start, n, crc))
                    start += n
                    if len(rows) == 10_000:
                        yield pack(rows)
                        rows = []
                if rows:
                    yield pack(rows)

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    starts = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    files = max(1, manifest.count())
    return starts.repartition(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` as token files and read them back, one row per document."""
    return token_files(read_table(spark, folder, "documents"))


def token_files(docs: DataFrame) -> DataFrame:
    """Documents as token files in the shared folder, under the 50k vocabulary of $TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(docs, path, work_root(docs.sparkSession, "token-files")))
