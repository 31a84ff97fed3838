"""Small tables made up for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "pra", "sta") for b in ("ren", "vol", "tis", "gam", "do", "pel", "sor")]


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) for _ in range(n)]


def documents(spark, texts, first_id=0, source="web"):
    """A documents table of the texts, with ids in order and an extra column that other tables also have."""
    rows = [(first_id + i, t, "en", source, len(t) if t is not None else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA + ", key string")


#: Null, empty, white space only, punctuation, one word, other scripts, control characters, a very long word.
ODD = [None, "", " \n\t ", "...", "one", "naïve 語 text 𝔘", "a\x1c b\x85c 　d", "y" * 20_000, "same text", "same text"]
