"""Finding passages of evaluation benchmarks in training documents, also when they were edited.

Runs of a few words are the seeds: every run of a benchmark item is one, so an
edited copy is found by whichever runs the edits left whole.  Where a document
has a seed and enough of the item's words, the item is aligned with the words
around it (Smith-Waterman), and the score tells how much of the item survives
substitutions, insertions and omissions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.hashing import ngram_hashes, word_hashes
from deedflow.llm.tables import map_slices, read_table, utf8

#: ASCII punctuation is read as white space.
PLAIN = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


def words_of(text: str | bytes | None) -> np.ndarray:
    text = text.encode() if isinstance(text, str) else text or b""
    return word_hashes(text.translate(PLAIN))


def alignment(item: np.ndarray, passage: np.ndarray, penalty: float = 0.5) -> tuple[float, int]:
    """The best local alignment's score and the place in ``passage`` after its last word.

    An equal word counts 1; a different, missing or added one costs ``penalty``.
    """
    row, places = np.zeros(len(passage) + 1), np.arange(len(passage) + 1) * penalty
    best = (0.0, 0)
    for word in item:
        new = np.maximum(row - penalty, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -penalty))
        row = np.maximum.accumulate(new + places) - places  # words added to the passage
        at = int(row.argmax())
        best = max(best, (float(row[at]), at))
    return best


class Seeds:
    """All runs of some items' words, and the search for these items in documents."""

    def __init__(self, items: list[tuple[int, np.ndarray]], run: int, least: float, penalty: float = 0.5):
        self.items, self.run, self.least, self.penalty = items, run, least, penalty
        self.sizes = np.array([len(words) for _, words in items], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words, self.word = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in items)]),
                                          return_inverse=True)
        grams = [ngram_hashes(words, run) for _, words in items]
        found = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(found, kind="stable")
        self.grams = found[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]

    def shared(self, numbers: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How many words of each of these items occur in a document, which no score can exceed."""
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        present = np.zeros(len(self.words), bool)
        present[at[self.words[at] == words]] = True
        sizes = self.sizes[numbers]
        first = np.cumsum(sizes) - sizes
        return np.add.reduceat(present[self.word[np.arange(sizes.sum()) + np.repeat(self.starts[numbers] - first, sizes)]],
                               first, dtype=np.int64)

    def search(self, words: np.ndarray) -> list[tuple[int, float, int]]:
        """``(item, score, end)`` of each item found in a document, with its best score."""
        grams = ngram_hashes(words, self.run)
        low = np.searchsorted(self.grams, grams, "left")
        hit = np.flatnonzero(self.grams[np.minimum(low, len(self.grams) - 1)] == grams) if len(self.grams) else low[:0]
        if not len(hit):
            return []
        low = low[hit]
        many = np.searchsorted(self.grams, grams[hit], "right") - low
        seed = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
        number, start = self.item[seed], np.repeat(hit, many) - self.at[seed]
        numbers = np.unique(number)
        numbers = numbers[self.shared(numbers, words) >= self.least * self.sizes[numbers]]
        kept = np.isin(number, numbers)
        best = {}
        for i, first, stop in self.passages(number[kept], start[kept], len(words)):
            item, passage = self.items[i][1], words[first:stop]
            if np.isin(item, passage).sum() < self.least * len(item):
                continue
            score, end = alignment(item, passage, self.penalty)
            if score >= self.least * len(item):
                best[i] = max(best.get(i, (0.0, 0)), (score / len(item), first + end))
        return [(self.items[i][0], *found) for i, found in best.items()]

    def passages(self, number: np.ndarray, start: np.ndarray, n_words: int) -> list[tuple[int, int, int]]:
        """``(item, first, stop)`` of the words that any sufficient alignment through these seeds can reach."""
        out = []
        for i, at in np.unique(np.stack([number, start], 1), axis=0).tolist():
            size = len(self.items[i][1])
            margin = int((1 - self.least) * size / self.penalty) + 1  # more added words cost too much
            first, stop = max(0, at - margin), min(n_words, at + size + margin)
            if out and out[-1][0] == i and first <= out[-1][2]:
                out[-1] = (i, out[-1][1], stop)
            else:
                out.append((i, first, stop))
        return out


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.6, run: int = 3, block: int = 20_000) -> DataFrame:
    """``(doc_id, item_id, score, end_word)`` for each benchmark item that a document contains.

    ``score`` is the alignment's share of the item's words, ``least`` or more;
    1 is a verbatim copy.  The benchmark is taken ``block`` items at a time, so
    that what tasks receive stays bounded, and each block is held against all
    documents.  Null or empty texts and items of fewer than ``run`` words match
    nothing, nor do copies in which no ``run`` words in a row are unchanged.  A
    repeated document or item gives its rows again.
    """
    rows, found = benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator(), None
    usable = ((r[0], words) for r in rows if len(words := words_of(r[1])) >= run)
    while True:
        items = list(islice(usable, block))
        if not items and found is not None:
            return found
        part = find_block(docs, items, least, run)
        found = part if found is None else found.unionByName(part)
        if len(items) == 0:
            return found


def find_block(docs: DataFrame, items: list[tuple[int, np.ndarray]], least: float, run: int) -> DataFrame:
    seeds = docs.sparkSession.sparkContext.broadcast(Seeds(items, run, least))

    def make():
        def search(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            rows = [(doc_id, *hit) for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")))
                    for hit in seeds.value.search(words_of(text))]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                              ["doc_id", "item_id", "score", "end_word"]) if rows else None

        return search

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, item_id long, score double, end_word long")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in ``documents``, verbatim or edited."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
