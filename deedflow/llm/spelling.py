"""Grouping words that differ by one letter, so that misspellings lead to the word they stand for.

One edit leaves at least one of two disjoint chunks of a word whole, and in
the part that it does hit again one of two.  The shorter word of a pair offers
these chunks, the longer one the runs of letters that stand at the same places
or one further on; words that agree on a chunk of both steps are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.session import materialize

#: Distinct words that a task counts before it passes them on.
HELD = 500_000


def word_counts(docs: DataFrame, least_letters: int = 7) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters, A-Z lower-cased, with at least ``least_letters`` of them."""
    pattern = re.compile("[a-zÀ-ÿ]{%d,}" % least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                counts.update(pattern.findall((text or b"").lower().decode()))
                if len(counts) >= HELD:
                    yield found()
                    counts.clear()
        yield found()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spared_chunks(word: Column, chunked: Column) -> Column:
    """Hashes of the letters that one edit can spare in a word of length ``chunked``, as they stand in ``word``.

    Letters before the edit keep their place from the start, letters after it
    their place from the end.
    """
    half = F.floor(chunked / 2)
    part = F.floor((chunked - half) / 2)

    def key(kind: int, first: Column, last: Column) -> Column:
        return F.xxhash64(F.lit(kind), chunked, F.left(word, first), F.right(word, last))

    none = F.lit(0)
    return F.array(key(0, half + part, none), key(1, half, part), key(2, part, half), key(3, none, half + part))


def near_words(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: every pair of words that differ by one inserted, deleted or replaced letter, once."""
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(spared_chunks(F.col("word"), size)).alias("key"))
    grams = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("size"))
             .select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(spared_chunks(F.col("word"), F.col("size"))).alias("key")))
    # A pair of equal length is met in both roles: one of them is enough.
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return (chunks.join(grams, "key").where(once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "a_n", "b", "b_n").distinct())


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where ``form`` leads when it is followed to the end, in a few doubling steps."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not roots.where("moved").head(1):
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_uses: int = 2, times: int = 10) -> DataFrame:
    """One row for every word of the documents with ``least_letters`` letters and ``least_uses`` uses or more.

    ``n``: its uses; ``n_near``: how many of the other words are one edit away;
    ``form``: the most used of these (of equals the first in the alphabet), if
    it is used ``times`` times as often, with its uses in ``form_n``; ``root``:
    the end of the chain of forms, the word itself without one.  Null texts
    hold no words, and repeated rows count as often as they occur.  Very long
    words are compared like all others.
    """
    if times < 2:
        raise ValueError("a form must be used more often than its variant")
    words = materialize(word_counts(docs, least_letters).where(F.col("n") >= least_uses), "words")
    pairs = near_words(words)
    # Both words of a pair count the other; the least of (-uses, word) is the most used.
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("minus"), F.col("b").alias("form")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("minus"), F.col("a").alias("form")).alias("near")))).alias("side"))
    best = sides.select("side.*").groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    used = -F.col("near.minus")
    found = materialize(words.join(best, "word", "left").select(
        "word", F.when(used >= times * F.col("n"), F.col("near.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(used >= times * F.col("n"), used).alias("form_n")), "near-words")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
