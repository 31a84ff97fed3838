import random

from deedflow.llm import similarity_join
from tests.llm.data import ODD, WORDS, documents, words


def brute_force(texts):
    """Component, set size and links of each text from all pairs."""
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root, links = list(range(len(sets))), [0] * len(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [(i, len(s), r, n) for i, (s, r, n) in enumerate(zip(sets, root, links))]


def edited_copies(n, seed):
    """A chain of texts, each with a word or two changed from the one before."""
    rng, text, out = random.Random(seed), words(120, seed), []
    for _ in range(n):
        text = list(text)
        for _ in range(rng.randint(1, 3)):
            text[rng.randrange(len(text))] = rng.choice(WORDS)
        out.append(" ".join(text))
    return out


def test_components_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK", 8)  # so that a cluster has several blocks
    passage = " ".join(words(60, 5))
    texts = [*ODD, *edited_copies(40, 1), *edited_copies(5, 2), *(f"{passage} {' '.join(words(50, 100 + i))}" for i in range(20)),
             *["Copied text of six words here"] * 9, *(" ".join(words(n, 9)) for n in range(1, 12))]
    found = similarity_join.similar_documents(documents(spark, texts).repartition(4))
    assert sorted(tuple(r) for r in found.collect()) == brute_force(texts)


def test_empty_table(spark):
    assert similarity_join.similar_documents(documents(spark, ["x"]).limit(0)).count() == 0
