import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.llm.periodic_runs import lyndon_lengths, maximal_runs, periodic_runs, run_digests
from tests.llm.data import ODD, documents, words


def all_runs(s, least):
    """Runs by trying every period at every place."""
    out = []
    for p in range(1, len(s)):
        i = 0
        while i + p < len(s):
            j = i
            while j + p < len(s) and s[j] == s[j + p]:
                j += 1
            size = j + p - i
            if j > i and size >= max(least, 2 * p) and not any(s[i : i + size - q] == s[i + q : i + size] for q in range(1, p)):
                out.append((i, size, p))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 2), max_size=7), st.integers(1, 6), st.lists(st.integers(0, 3), max_size=12))
def test_runs_and_lyndon_words_equal_brute_force(before, repeated, times, after):
    s = before + repeated * times + after
    if s:
        longest = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) - i for i in range(len(s))]
        assert lyndon_lengths(np.array(s)).tolist() == longest
        for least in (2, 12):
            assert maximal_runs(np.array(s), least) == all_runs(s, least)


def test_documents_keep_one_period(spark):
    rng = random.Random(3)
    line = words(9, 1)
    texts = [*ODD, " ".join(words(30, 2) + line * 4 + line[:5] + words(20, 4)), "ha " * 5000, " ".join(words(200, 5)),
             *(" ".join(words(rng.randint(1, 5), i) * rng.randint(1, 9)) for i in range(20))]
    found = {r.doc_id: r for r in periodic_runs(documents(spark, texts)).collect()}
    digests = {r.doc_id: r for r in run_digests(periodic_runs(documents(spark, texts))).collect()}
    assert len(found) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        parts = (text or "").encode().split()
        runs = all_runs(parts, 12) if len(parts) < 5000 else [(0, 5000, 1)]
        dropped = {k for start, size, p in runs for k in range(start + p, start + size)}
        kept = b" ".join(w for k, w in enumerate(parts) if k not in dropped)
        assert [tuple(r) for r in found[i].runs] == runs and found[i].collapsed.encode() == kept
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(digests[i]) == (i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                                     hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_empty_table(spark):
    assert run_digests(periodic_runs(documents(spark, ["x"]).limit(0))).count() == 0
