"""Joining documents whose sets of word shingles overlap: exact Jaccard similarity at any size.

Documents and shingles form a sparse incidence matrix, and its product with
its own transpose holds all overlaps.  Only blocks of it that can hold a link
are computed.  Similarity bounds how many shingles two linked documents can
differ in, given their sizes, so in any fixed order of shingles both have the
same two neighbours somewhere near the start of their lists.  Documents that
share such a neighbouring pair are put into one cluster; within a cluster, the
product is computed in blocks ordered by size, and blocks and pairs below the
bound that their sizes set are discarded.

Equal sets are one row of the matrix, so exact copies cost nothing further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.llm.components import connected_components
from deedflow.llm.hashing import ODD, mixed, shingles
from deedflow.llm.tables import map_slices, read_table, utf8
from deedflow.session import materialize

#: Documents of a cluster in one block of the product.
BLOCK = 512
#: Counters for finding shingles that very many documents share.
COUNTER_BITS = 22
#: Places in the bitmap that tells which documents may be in a cluster.
FILTER_BITS = 26


def set_key(members: np.ndarray) -> int | None:
    """A 63-bit name for a set of shingles; None for an empty one."""
    if not len(members):
        return None
    return int(mixed(np.array([np.sum(mixed(members ^ ODD)) + np.uint64(len(members))]))[0] >> np.uint64(1))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, size and key of each document's set."""
    def make():
        def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingles(text, words) for text in utf8(batch.column("text"))]
            return pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_shingles": pa.array(map(len, sets), pa.int64()), "key": pa.array(map(set_key, sets), pa.int64())})

        return measure

    return map_slices(docs.select("doc_id", "text"), make, "doc_id long, n_shingles long, key long")


def common_counters(docs: DataFrame, words: int, times: int = 4) -> np.ndarray:
    """Hash counters of shingles that stand out as common, for putting these last in the order.

    A task reports the counters that hold well over the mean.  Any result gives
    a correct join; a good one keeps passages that many documents share from
    tying them together.  At most 2^22 numbers reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                sets = [shingles(text, words) for text in utf8(batch.slice(start, 1000).column("text"))]
                found, n = np.unique(np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS), return_counts=True)
                totals[found.astype(np.int64)] += n
        high = np.flatnonzero(totals > times * totals.mean() + 8)
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(totals[high])], ["counter", "n"])

    rows = docs.select("text").mapInArrow(count, "counter long, n long").select("counter").distinct()
    return np.array([r.counter for r in rows.collect()], np.int64)


def neighbour_pairs(docs: DataFrame, words: int, common: np.ndarray, percent: int) -> DataFrame:
    """``(pair, key)``: neighbours near the start of each set's ordered list, common shingles last.

    With similarity t, sets x and y share at least t/(1+t) * (|x| + |y|)
    members.  Going through the shared ones in order, each gap between two of
    them that isn't clean takes up a member of only one set, and there are too
    few of these to spoil every gap: a clean one comes within the first
    2(1-t) * |x| + 2 members of x, whatever the size of y.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def make():
        late = np.zeros(1 << COUNTER_BITS, bool)
        late[shared.value] = True
        seen = set()

        def pairs(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            found, keys, lengths = [], [], []
            for text in utf8(batch.column("text")):
                members = shingles(text, words)
                key = set_key(members)
                if len(members) < 2 or key in seen:  # copies within a task send their pairs once
                    continue
                seen.add(key)
                last = late[(members >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                ordered = np.concatenate([members[~last], members[last]])[: 2 * (100 - percent) * len(members) // 100 + 2]
                found.append(mixed(ordered[:-1] * ODD + ordered[1:]).view(np.int64))
                keys.append(key)
                lengths.append(len(ordered) - 1)
            if found:
                return pa.RecordBatch.from_arrays([np.concatenate(found), np.repeat(np.array(keys, np.int64), lengths)], ["pair", "key"])

        return pairs

    return map_slices(docs.select("text"), make, "pair long, key long")


def runs(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Rows with equal values in the ``names`` columns, which come one after another, as tables."""
    held, held_key = [], None
    for batch in batches:
        keys = list(zip(*(batch.column(n).to_pylist() for n in names)))
        starts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            if held and keys[start] != held_key:
                yield held_key, pa.Table.from_batches(held)
                held = []
            held_key = keys[start]
            held.append(batch.slice(start, stop - start))
    if held:
        yield held_key, pa.Table.from_batches(held)


def overlaps(rows: list[np.ndarray], columns: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """The product of two blocks of the incidence matrix: shared shingles of each pair of documents."""
    left, right = np.concatenate(rows), np.concatenate(columns)
    both = np.intersect1d(left, right)  # other shingles add nothing
    counts = np.zeros((len(rows), len(columns)), np.float32)
    sides = []
    for sets, members in ((rows, left), (columns, right)):
        at = np.searchsorted(both, members)
        hit = both[np.minimum(at, len(both) - 1)] == members if len(both) else np.zeros(len(members), bool)
        sides.append((np.repeat(np.arange(len(sets)), [len(s) for s in sets])[hit], at[hit]))
    for first in range(0, len(both), width):
        dense = []
        for (doc, at), n in zip(sides, counts.shape):
            part = (at >= first) & (at < first + width)
            block = np.zeros((n, min(width, len(both) - first)), np.float32)
            block[doc[part], at[part] - first] = 1
            dense.append(block)
        counts += dense[0] @ dense[1].T
    return counts


def linked_in_blocks(members: DataFrame, words: int, percent: int) -> DataFrame:
    """For each document and block it takes part in: one link to it in the block, and how many it has.

    ``members``: node, cluster, text, n_shingles, copies.
    """
    size_order = Window.partitionBy("cluster").orderBy("n_shingles", "node")
    placed = members.withColumn("block", F.floor((F.row_number().over(size_order) - 1) / BLOCK))
    spans = placed.groupBy("cluster", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    a, b = spans.alias("a"), spans.alias("b")
    # Blocks hold ascending sizes: only those near in size can hold links.
    near = (F.col("a.cluster") == F.col("b.cluster")) & (F.col("a.block") <= F.col("b.block"))
    pairs = a.join(b, near & (100 * F.col("a.high") >= percent * F.col("b.low"))).select(
        F.col("a.cluster").alias("cluster"), F.col("a.block").alias("first"), F.col("b.block").alias("second"))
    sides = pairs.select("cluster", "first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    tasks = (placed.join(sides, ["cluster", "block"]).select("cluster", "first", "second", "block", "node", "text", "copies")
             .repartition("cluster", "first", "second").sortWithinPartitions("cluster", "first", "second"))

    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, first, second), table in runs(batches, ["cluster", "first", "second"]):
            blocks, nodes = np.array(table["block"]), np.array(table["node"])
            copies, sets = np.array(table["copies"]), [shingles(text, words) for text in utf8(table["text"])]
            rows, columns = np.flatnonzero(blocks == first), np.flatnonzero(blocks == second)
            shared = overlaps([sets[i] for i in rows], [sets[i] for i in columns])
            sizes = np.array([len(s) for s in sets])
            linked = 100 * shared >= percent * (sizes[rows][:, None] + sizes[columns] - shared)
            linked &= nodes[rows][:, None] != nodes[columns]
            out = []
            for own, others, matrix in ((rows, columns, linked), (columns, rows, linked.T))[: 1 + (first != second)]:
                has = matrix.any(axis=1)
                out.append((nodes[own][has], nodes[others][matrix[has].argmax(axis=1)], (matrix[has] @ copies[others]), own[has]))
            # One link a document ties it to a neighbour, not all of a component: add the forest's other links.
            a, b = spanning_links(linked, nodes[rows], nodes[columns])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([*(o[0] for o in out), a])), pa.array(np.concatenate([*(o[1] for o in out), b])),
                pa.array(np.concatenate([*(o[2] for o in out), np.zeros(len(a), np.int64)]).astype(np.int64))], ["a", "b", "links"])

    return tasks.mapInArrow(product, "a long, b long, links long")


def spanning_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all documents of each component of a block, fewer than it has documents."""
    names = np.unique(np.concatenate([rows, columns]))
    to_row, to_column = np.searchsorted(names, rows), np.searchsorted(names, columns)
    left, found = set(range(len(names))), []
    across = {}
    for side, other, matrix in ((to_row, to_column, linked), (to_column, to_row, linked.T)):
        for i, name in enumerate(side):
            across.setdefault(int(name), []).append((matrix[i], other))
    while left:
        stack = [left.pop()]
        while stack:
            at = stack.pop()
            for row, other in across[at]:
                for new in other[row]:
                    if new in left:
                        left.discard(int(new))
                        stack.append(int(new))
                        found.append((names[at], names[new]))
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def likely_members(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``node`` and ``text`` of documents whose id may be among ``ids``; most others are left out.

    A hashed bitmap of fixed size (8 MB) goes to the tasks, so that texts which
    the following join would drop aren't shuffled for it.
    """
    def place(column: str) -> Column:
        return F.xxhash64(column).bitwiseAND((1 << FILTER_BITS) - 1) + 1

    maps = (ids.select(place("node").alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")))
    bits = np.zeros(((1 << FILTER_BITS) >> 15, 4096), np.uint8)
    for row in maps.collect():
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy() - 1
            found = shared.value[at >> 15, (at & 32767) >> 3] >> (at & 7) & 1
            yield batch.select(["node", "text"]).filter(pa.array(found.astype(bool)))

    placed = docs.select(F.col("doc_id").cast("long").alias("node"), "text").select("node", "text", place("node").alias("place"))
    return placed.mapInArrow(select, "node long, text string")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more of their shingle sets.

    One row per document: ``doc_id``, ``n_shingles`` (size of its set of
    distinct ``words``-word runs, A-Z lower-cased), ``component_id`` (smallest
    ``doc_id`` reachable by links) and ``n_links``.  A document with fewer
    words is one shingle; one without words or text has an empty set and no
    links.  Repeated rows count as copies.
    """
    sets = materialize(shingle_sets(docs, words), "shingle-sets")
    classes = sets.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))
    pairs = neighbour_pairs(docs, words, common_counters(docs, words), percent)
    before = F.lag("key").over(Window.partitionBy("pair").orderBy("key"))
    clusters = connected_components(pairs.select("key", before.alias("other")).where("other <> key")
                                    .select(F.col("other").alias("a"), F.col("key").alias("b")))
    classes = materialize(classes, "set-classes")
    candidates = materialize(classes.join(clusters.select(F.col("node").alias("key"), F.col("root").alias("cluster")), "key"), "candidates")
    texts = likely_members(docs, candidates).join(candidates, "node").dropDuplicates(["node"])
    links = materialize(linked_in_blocks(texts, words, percent), "set-links")
    roots = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = (classes.join(roots, "node", "left").join(counts, "node", "left").select(
        "key", F.coalesce("root", "node").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return sets.join(joined, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of ``documents``: five-word shingles, similarity 0.8 or more."""
    return similar_documents(read_table(spark, folder, "documents"))
