import random

import numpy as np
import xxhash

from deedflow.llm import simhash
from tests.llm.data import ODD, WORDS, documents, words


def plain_fingerprint(text):
    """The definition, one bit and one shingle at a time."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = [b" ".join(parts[i : i + 3]) for i in range(max(1, len(parts) - 2))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, bits=3):
    """The smallest position that each fingerprint reaches, from all pairs."""
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= bits and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_every_word_has_one_codeword_within_three_bits():
    errors = simhash.near_errors(simhash.remainders())
    weights = np.where(errors < 0, 9, np.bitwise_count(np.maximum(errors, 0)))
    assert (weights[:, 0] <= 3).all() and ((weights[:, 1:] == 4) == (weights[:, :1] == 3)).all()


def test_groups_equal_all_pairs(spark):
    rng, texts = random.Random(1), [*ODD]
    for seed in range(40):
        text = words(rng.choice([5, 60, 400]), seed)
        for _ in range(4):
            texts.append(" ".join(text))
            text[rng.randrange(len(text))] = rng.choice(WORDS).title()
    prints = [plain_fingerprint(t) for t in texts]
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert found == dict(enumerate(zip(prints, components(prints))))
    assert len(set(components(prints))) < len(set(prints))  # some different fingerprints are linked


def test_links_connect_all_near_fingerprints(spark, monkeypatch):
    """Scattered fingerprints with up to three bits flipped, and a crowd around one of them that is split into parts."""
    monkeypatch.setattr(simhash, "BLOCK", 50)
    rng = random.Random(2)

    def flipped(x, n):
        return x ^ sum(1 << b for b in rng.sample(range(64), n))

    centres = [rng.getrandbits(64) for _ in range(300)]
    prints = {*centres, *(flipped(c, rng.randint(1, 4)) for c in centres), *(flipped(centres[0], rng.randint(1, 3)) for _ in range(400)), 0, 7, 2**64 - 1}
    prints = sorted(prints)
    rows = spark.createDataFrame([(x - (x >> 63 << 64),) for x in prints], "print long").repartition(3)
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_prints(rows).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    root = {x: x for x in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    assert [top(x) for x in prints] == [prints[i] for i in components(prints)]


def test_empty_table_and_rows_without_id(spark):
    docs = documents(spark, ["some words of text here"] * 2)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    some = docs.selectExpr("if(doc_id = 0, null, doc_id) doc_id", "text")
    assert [r.component_id for r in simhash.near_duplicates(some).collect()] == [1, 1]
