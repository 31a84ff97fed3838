"""Quality rules: fixed limits on document statistics, then a learned verdict.

The statistics count words, symbols, repeated lines and repeated windows of
words.  Documents within the limits are judged by boosted trees fitted on
labelled documents; more symbols or repetition can never improve a verdict.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.boosted_trees import Forest, fit
from deedflow.llm.hashing import ngram_hashes
from deedflow.llm.tables import map_slices, read_table, utf8

SYMBOLS = b"#*$%&|<>"

#: Learned features, and how the chance to be kept may move as each grows (-1: only down).
FEATURES = {
    "n_words": 0, "word_length": 0, "symbols_per_word": -1, "duplicate_lines": -1, "repeated_words": -1,
    "distinct_words": 0, "upper_case": -1, "exclamations_per_word": -1, "words_per_line": 0, "digits": 0,
}


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words that lie in some window of consecutive words that the text has more than once."""
    if len(words) <= window:
        return 0
    keys = ngram_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), window)
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    if not len(same):
        return 0
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    covered = np.zeros(len(words) + 1, np.int64)
    covered[starts] += 1
    np.subtract.at(covered, starts + window, 1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """Exact counts (words, their code points, symbols, repeated lines, repeated words) and learned features."""
    words = text.split()
    n = len(words)
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    raw = np.bincount(np.frombuffer(joined, np.uint8), minlength=256)
    some = max(n, 1)
    features = [n, chars / some, symbols / some, duplicates / max(len(lines), 1), repeated / some, len(set(words)) / some,
                raw[65:91].sum() / max(chars, 1), raw[33] / some, n / max(len(lines), 1), raw[48:58].sum() / max(chars, 1)]
    return [n, chars, symbols, duplicates, repeated], features


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Forest | None:
    """Fit the trees on at most ``sample`` labelled documents, those whose ids have the lowest hashes.

    Returns None when no labelled document is there or all have one label.
    """
    chosen = (labels.where("quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``sample`` ids

    def make():
        def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [statistics(text)[1] for text in utf8(batch.column("text"))]
            return pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.float64())), batch.column("quality").cast(pa.int32())], ["x", "y"])

        return measure

    rows = map_slices(labelled, make, "x array<double>, y int").collect()  # bounded by ``sample``
    x, y = np.array([r.x for r in rows]), np.array([r.y for r in rows], float)
    return fit(x, y, list(FEATURES.values())) if len(set(y)) == 2 else None


def judge(docs: DataFrame, forest: Forest | None, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them repeated.  ``kept`` is false for these
    and otherwise the trees' verdict (true without trees).  A null text has no
    words; every input row gives one row.
    """
    def make():
        def judged(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, features = zip(*map(statistics, utf8(batch.column("text"))))
            counts = np.array(counts)
            failed, kept, score = verdicts(counts, np.array(features, float), forest, least_words, most_repeated)
            columns = [batch.column("doc_id").cast(pa.int64()), *map(pa.array, counts.T)]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array(failed), pa.array(kept), pa.array(score)], names)

        names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
        return judged

    return map_slices(docs.select("doc_id", "text"), make,
                      "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                      "n_repeat_words long, base_failed boolean, kept boolean, score double")


def keep_good(docs: DataFrame, forest: Forest | None, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """The rows, with all their columns, that :func:`judge` keeps; nothing is shuffled."""
    def make():
        def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, features = zip(*map(statistics, utf8(batch.column("text"))))
            return batch.filter(pa.array(verdicts(np.array(counts), np.array(features, float), forest, least_words, most_repeated)[1]))

        return keep

    return map_slices(docs, make, docs.schema)


def verdicts(counts: np.ndarray, features: np.ndarray, forest: Forest | None, least_words: int,
             most_repeated: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which documents break a limit, which are kept, and the trees' scores."""
    score = forest.score(features) if forest else np.ones(len(counts))
    failed = (counts[:, 0] < least_words) | (100 * counts[:, 4] > most_repeated * counts[:, 0])
    return failed, ~failed & (score >= 0.5), score


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by trees learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return judge(docs, learn(docs, read_table(spark, folder, "labels")))
