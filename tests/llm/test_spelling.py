import random
import re
from collections import Counter

import pytest

from deedflow.llm.spelling import spelling_variants
from tests.llm.data import ODD, WORDS, documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, some in near.items():
        best = min(some, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (w, form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


def test_variants_equal_all_pairs(spark):
    """Words made up for the test, some with letters changed, added or left out, in two steps from common to rare."""
    rng, texts = random.Random(4), [*ODD, None, "straße STRASSE Écoliers écoliers"]
    for i in range(60):
        word = rng.choice(WORDS) + rng.choice(WORDS) + rng.choice(["", "é", "Ö"])
        texts.append(f"{word} " * 400)
        for times in (21, 2):
            for _ in range(3):
                at = rng.randrange(len(word))
                typo = word[:at] + rng.choice(["", "x", word[at] + "e", "É"]) + word[at + 1 :]
                texts.append(f"({typo}) {typo.title()}-" * (times // 2 + 1))
            word = typo
    found = {r.word: tuple(r) for r in spelling_variants(documents(spark, texts).repartition(3)).collect()}
    wanted = brute_force(texts)
    assert found == wanted
    assert any(root != form for _, form, root, *_ in wanted.values() if form)  # chains occur


def test_empty_table_and_senseless_limit(spark):
    docs = documents(spark, ["x"])
    assert spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(docs, times=1)
