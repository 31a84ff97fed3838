"""Finding stretches of a text that repeat with a period, such as a line copied many times in a row.

Every maximal periodic run contains a Lyndon word as long as its period that
is the longest one to start at its place, under the order of the words or its
reverse.  The first phase of Baier's suffix sorter groups places by just these
longest Lyndon words; each is then extended to both sides as far as the text
keeps its period.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.hashing import ngram_hashes
from deedflow.llm.tables import map_slices, utf8


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    Places with equal words so far form a group; groups lie in sorted order.
    From the highest group down, each member's word is appended to the nearest
    lower place on its left, which thereby rises within its own group.  When a
    group's turn comes, its words are complete.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    cuts = np.flatnonzero(np.diff(symbols[order], prepend=symbols[order[0]] - 1))
    stops = np.append(cuts[1:], n)
    group = np.empty(n, np.int64)
    group[order] = np.repeat(cuts, stops - cuts)
    group, order = group.tolist(), order.tolist()
    stop = dict(zip(cuts.tolist(), stops.tolist()))     # a group is named by its first rank
    ending = {e: g for g, e in stop.items()}
    members = {g: order[g:e] for g, e in stop.items()}
    length, lower = [1] * n, list(range(n))             # lower: the way to the nearest place not yet done
    end = n
    while end:
        this = ending[end]
        end = this
        done = members.pop(this)
        if len(done) > 1:
            done = [i for i in done if group[i] == this]
        for i in done:
            lower[i] = i - 1
        times = {}
        for i in done:
            at = i
            while at >= 0 and lower[at] != at:
                at = lower[at]
            while i != at and lower[i] != at:
                lower[i], i = at, lower[i]
            if at >= 0:
                times[at] = times.get(at, 0) + 1
        size = length[done[0]] if done else 0
        if len(times) == 1:
            (i, k), = times.items()
            length[i] += k * size
            rising = [(group[i], [i])]
        else:
            together = defaultdict(list)
            for i, k in times.items():
                length[i] += k * size
                together[-k, group[i]].append(i)
            rising = [(old, together[k, old]) for k, old in sorted(together)]  # most repeats first: they rise highest
        for old, some in rising:
            last = stop[old]
            new = last - len(some)
            if new != old:
                for i in some:
                    group[i] = new
                members[new], stop[new], ending[last] = some, last, new
                stop[old], ending[new] = new, old
    return np.array(length)


def repeated_stretches(symbols: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch that short sequences which the text has twice cover without a gap.

    A run's words but for its last period come again one period later, and
    these are half of ``least`` or more: so every run lies in one stretch.
    """
    size = max((least + 1) // 2, 1)
    grams = ngram_hashes(symbols.astype(np.uint64), size)
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if len(same):
        starts = np.unique(np.concatenate([order[same], order[same + 1]]))
        gaps = np.flatnonzero(np.diff(starts) > size) + 1
        for first, last in zip(starts[np.append(0, gaps)], starts[np.append(gaps, len(starts)) - 1]):
            if last + size - first >= least:
                yield int(first), int(last + size)


def maximal_runs(symbols: np.ndarray, least: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run of ``least`` symbols and two periods or more, in order."""
    found = {(first + start, length, period) for first, end in repeated_stretches(symbols, least)
             for start, length, period in extended_words(symbols[first:end], least)}
    return sorted(found, key=lambda run: (run[0], run[2]))


def extended_words(symbols: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Runs found by extending the longest Lyndon words of both orders; a run may come twice."""
    n, s = len(symbols), symbols.tolist()
    places = np.arange(n)
    for ordered in (symbols, -symbols):
        periods = lyndon_lengths(ordered)
        after = places + periods
        on = symbols[np.minimum(after, n - 1)] == symbols
        on[after >= n] = False
        back = symbols[after - 1] == symbols[places - 1]
        back[0] = False
        reach = {}  # where the last stretch with a period ends
        for start in np.flatnonzero(on | back).tolist():
            period = int(periods[start])
            end = start + period
            if end <= reach.get(period, 0):
                continue
            while end < n and s[end] == s[end - period]:
                end += 1
            while start and s[start - 1] == s[start - 1 + period]:
                start -= 1
            reach[period] = end
            if end - start >= max(least, 2 * period):
                yield start, end - start, period


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every document.

    ``runs`` lists start, length and period, in words, of each stretch of
    ``least`` words and two periods or more that repeats with its period and
    can't be extended.  ``collapsed`` is the text without the repetitions: each
    run keeps its first period, and words are joined by one space.  Null and
    empty texts have no runs and collapse to an empty text; rows are never
    dropped or merged.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def make():
        def search(batch: pa.RecordBatch) -> pa.RecordBatch:
            runs, texts = [], []
            for text in utf8(batch.column("text")):
                words, names = text.split(), {}
                symbols = np.array([names.setdefault(word, len(names)) for word in words], np.int64)
                found = maximal_runs(symbols, least) if words else []
                kept = np.ones(len(words), bool)
                for start, length, period in found:
                    kept[start + period : start + length] = False
                runs.append([dict(zip(run.names, r)) for r in found])
                texts.append(b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)]))
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(runs, pa.list_(run)), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

        return search

    return map_slices(docs.select("doc_id", "text"), make,
                      "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one with its exponent, and digests of all runs and of the collapsed text."""
    def line(r: Column) -> Column:
        return F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))

    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("minus"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.minus")).alias("period"),
        F.expr("1000 * longest.length div -longest.minus").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


