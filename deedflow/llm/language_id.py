"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams.  A document's
own list is compared with each profile: every n-gram counts the places by
which its rank differs, or the whole profile length when it is missing, and
the language with the least total wins.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.llm.tables import map_slices, read_table, strings

#: N-grams that a profile and a document's own list keep.
PROFILE_SIZE = 400


#: Bits that hold any code point; three of them fit into a code.
POINT = np.uint64(21)


@cache
def letters() -> np.ndarray:
    """Lower-case code point of each letter, 0 for all else; of a longer lower-case form its first."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)), np.uint32, 0x110000)


def grams(text: str) -> np.ndarray:
    """Codes of the n-grams of one to three characters in a text's words, with a mark at word borders."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kept = letters()[points].astype(np.uint64)
    kept = np.concatenate([np.zeros(1, np.uint64), kept, np.zeros(1, np.uint64)])
    kept = kept[np.append(True, (kept[1:] > 0) | (kept[:-1] > 0))]  # one border between words
    pairs = kept[:-1] << POINT | kept[1:]
    triples = pairs[:-1] << POINT | kept[2:]
    return np.concatenate([kept[kept > 0], pairs, triples[kept[1:-1] > 0]]) if kept.any() else kept[:0]


def ranked(codes: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent codes, ties by code."""
    return codes[np.lexsort((codes, -counts))[:size]]


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Each language's ``size`` most frequent n-grams over all documents with a ``lang``.

    Only the finished profiles reach the driver: ``size`` numbers per language.
    """
    def make():
        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts, out = strings(batch.column("text")), []
            for lang in sorted(set(langs)):
                codes, counts = np.unique(np.concatenate([grams(texts[i]) for i in np.flatnonzero(langs == lang)]), return_counts=True)
                out.append((np.full(len(codes), lang, object), codes.astype(np.int64), counts))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), t) for c, t in zip(zip(*out), (pa.string(), pa.int64(), pa.int64()))],
                ["lang", "gram", "n"])

        return count

    counts = map_slices(docs.where("lang is not null and text is not null").select("lang", "text"), make,
                        "lang string, gram long, n long", rows=1000)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("place", place).where(F.col("place") <= size)
           .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "gram"))).alias("grams")))
    return {row.lang: np.array([g.gram for g in row.grams], np.uint64) for row in sorted(top.collect())}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id``, predicted language and a score from 0 to 1 for every document, from its text alone.

    The score is 1 for a document whose n-grams stand in the profile's own
    order.  A text that is null or has no letters gets ``und`` and 0, as does
    every text when there are no profiles; ties go to the first name.
    """
    def make():
        names, tables = list(profiles), []
        for profile in profiles.values():
            order = np.argsort(profile)
            tables.append((profile[order], order))

        def one(text: str) -> tuple[str, float]:
            codes, counts = np.unique(grams(text), return_counts=True)
            if not len(codes) or not names:
                return "und", 0.0
            own = ranked(codes, counts, size)
            ranks, totals = np.arange(len(own)), []
            for codes, order in tables:
                at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
                totals.append(np.where(codes[at] == own, np.minimum(np.abs(order[at] - ranks), size), size).sum())
            best = int(np.argmin(totals))
            return names[best], 1 - float(totals[best]) / (size * len(own))

        def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
            langs, scores = zip(*map(one, strings(batch.column("text"))))
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

        return predict

    return map_slices(docs.select("doc_id", "text"), make, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a third of them, by checksum of the id, is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
