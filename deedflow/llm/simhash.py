"""Grouping near duplicates by 64-bit similarity fingerprints, found through the binary Golay code.

Every word of 23 bits lies within three bits of exactly one of the code's 4096
codewords.  A fingerprint is cut into three segments; if two fingerprints
differ in three bits at most, at least two segments differ in one bit at most,
and the codeword next to a segment of one of them is within four bits of the
other's.  So one side offers the codewords next to its segments, the other all
those within four bits (one or six a segment), and pairs of segments are
joined on both codewords at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.components import connected_components
from deedflow.llm.tables import map_slices, read_table, utf8
from deedflow.session import materialize

#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the code; codewords have 23 bits.
GENERATOR, LENGTH, CHECKS = 0b101011100011, 23, 11
#: First bit and number of bits of each segment.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
#: Nearest codewords of one key that one task compares with the key's other fingerprints.
BLOCK = 4096


def fingerprint(text: bytes, words: int = 3) -> int:
    """The bits that over half of the text's shingles have set in their XXH64; 0 for a text without words.

    Shingles are ``words`` consecutive words, A-Z lower-cased, joined by a
    space; repeated ones count each time.  A shorter text is one shingle.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    last = min(words, len(parts)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[: len(parts) - last].tolist(), ends[last:].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 65536):
        counts += np.unpackbits(hashes[first : first + 65536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed long, for every document."""
    def make():
        def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = np.array([fingerprint(text, words) for text in utf8(batch.column("text"))], np.uint64)
            return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found.view(np.int64))], ["doc_id", "print"])

        return measure

    return map_slices(docs.select("doc_id", "text"), make, "doc_id long, print long")


def remainders() -> np.ndarray:
    """The check bits that belong to each of the 4096 messages."""
    out = np.arange(1 << (LENGTH - CHECKS), dtype=np.int64) << CHECKS
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        out ^= (out >> bit & 1) * (GENERATOR << (bit - CHECKS))
    return out


def near_errors(checks: np.ndarray) -> np.ndarray:
    """For each syndrome the bits to flip to reach a codeword: the nearest first, then up to five that are four bits away; -1 for none."""
    table = np.full((1 << CHECKS, 6), -1, np.int64)
    filled = np.zeros(1 << CHECKS, np.int64)
    for weight in range(5):
        for places in combinations(range(LENGTH), weight):
            error = sum(1 << p for p in places)
            syndrome = (error & (1 << CHECKS) - 1) ^ checks[error >> CHECKS]
            table[syndrome, filled[syndrome]] = error
            filled[syndrome] += 1
    return table


def codeword_keys(classes: DataFrame, nearest: bool = False) -> DataFrame:
    """``key``, ``print`` and ``own`` for each pair of segments and codewords within four bits of them.

    ``own`` marks the pair of nearest codewords; with ``nearest`` only these come.
    """
    def make():
        checks = remainders()
        errors = near_errors(checks)

        def keys(batch: pa.RecordBatch) -> pa.RecordBatch:
            prints = batch.column("print").to_numpy().view(np.uint64)
            near = []
            for first, size in SEGMENTS:
                part = (prints >> np.uint64(first) & np.uint64((1 << size) - 1)).astype(np.int64)
                flips = errors[(part & (1 << CHECKS) - 1) ^ checks[part >> CHECKS]][:, : 1 if nearest else 6]
                near.append(np.where(flips < 0, -1, (part[:, None] ^ flips) >> CHECKS))
            out = []
            for pair, (a, b) in enumerate(combinations(range(len(SEGMENTS)), 2)):
                x, y = near[a][:, :, None], near[b][:, None, :]
                row, i, j = np.nonzero((x >= 0) & (y >= 0))
                out.append((pair << 24 | near[a][row, i] << 12 | near[b][row, j], row, (i == 0) & (j == 0)))
            key, row, own = map(np.concatenate, zip(*out))
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints.view(np.int64)[row]), pa.array(own)], ["key", "print", "own"])

        return keys

    return map_slices(classes.select("print"), make, "key long, print long, own boolean", rows=5000)


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of sorted rows, cut only where ``key`` or ``part`` changes."""
    held = []
    for batch in batches:
        key, part = batch.column("key").to_numpy(), batch.column("part").to_numpy()
        cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(part) != 0)) + 1
        columns = [key, part, batch.column("print").to_numpy().view(np.uint64), batch.column("own").to_numpy(zero_copy_only=False)]
        if held and len(key) and (held[-1][0][-1], held[-1][1][-1]) != (key[0], part[0]):
            cuts = np.append(0, cuts)
        if len(cuts):
            held.append([c[: cuts[-1]] for c in columns])
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
            columns = [c[cuts[-1] :] for c in columns]
        held.append(columns)
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def spanning_links(own: np.ndarray, prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that tie together all fingerprints which chains of near pairs (one of them in ``own``) connect.

    A fingerprint is dealt with once, when it is first reached, so there are
    fewer links than fingerprints, however many pairs are near.
    """
    left = prints
    is_own = np.isin(prints, own)
    while len(left):
        reached, left, from_own, is_own = left[:1], left[1:], is_own[:1], is_own[1:]
        while len(reached):
            at, reached, at_own, from_own = reached[0], reached[1:], from_own[0], from_own[1:]
            near = (np.bitwise_count(left ^ at) <= bits) & (is_own | at_own)
            if near.any():
                yield np.repeat(at, near.sum()), left[near]
                reached, from_own = np.append(reached, left[near]), np.append(from_own, is_own[near])
                left, is_own = left[~near], is_own[~near]


def near_prints(classes: DataFrame, bits: int = 3) -> DataFrame:
    """``a, b``: links between distinct fingerprints that differ in ``bits`` (at most 3) or fewer bits.

    Every near pair is connected by links, if not always by one of its own.
    A key that very many fingerprints have as their nearest is split into
    parts, each with a share of these and all others.
    """
    many = codeword_keys(classes, nearest=True).groupBy("key").count().where(F.col("count") > BLOCK)
    parts = materialize(many.select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")), "common-keys")
    share = F.pmod(F.xxhash64("print"), F.coalesce("parts", F.lit(1)))
    placed = (codeword_keys(classes).join(parts, "key", "left")
              .select("key", "print", "own", share.alias("share"), F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
              .select("key", F.col("part").cast("long").alias("part"), "print", (F.col("own") & (F.col("share") == F.col("part"))).alias("own"))
              .repartition("key", "part").sortWithinPartitions("key", "part"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, part, prints, own in whole_keys(batches):
            a, b = [], []
            first = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(part) != 0))) if len(key) else np.zeros(0, int)
            sizes = np.diff(np.append(first, len(key)))
            # Most keys hold one fingerprint only, or are next to none.
            useful = np.repeat((sizes > 1) & np.logical_or.reduceat(own, first), sizes) if len(key) else own
            key, part, prints, own, sizes = key[useful], part[useful], prints[useful], own[useful], np.repeat(sizes, sizes)[useful]
            small = sizes <= 32
            for step in range(1, min(32, len(key))):
                near = (small[step:] & (key[step:] == key[:-step]) & (part[step:] == part[:-step]) & (own[step:] | own[:-step])
                        & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= bits))
                at = np.flatnonzero(near)
                a.append(prints[at])
                b.append(prints[at + step])
            start = 0
            while start < len(key):
                if small[start]:
                    start += int(np.argmin(np.append(small[start:], False)))
                    continue
                span = slice(start, start + int(sizes[start]))
                for x, y in spanning_links(prints[span][own[span]], prints[span], bits):
                    a.append(x)
                    b.append(y)
                start = span.stop
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in (a, b)], ["a", "b"])

    return placed.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached by going
    from fingerprint to fingerprint, each at most ``bits`` bits from the one
    before.  Texts without words share fingerprint zero and are linked like all
    others.  A row without an id takes part in links and gets its component.
    """
    if not 0 <= bits <= 3:
        raise ValueError("links of at most 3 bits can be found")
    prints = materialize(fingerprints(docs, words), "fingerprints")
    classes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("low")), "print-classes")
    roots = connected_components(near_prints(classes, bits))
    rooted = classes.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "low", F.coalesce("root", "print").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    components = materialize(rooted.join(lowest, "root").select("print", "component_id"), "print-components")
    return prints.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of ``documents``: three-word shingles, up to three differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
