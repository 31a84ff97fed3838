import itertools
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deedflow.llm import token_counts, token_files
from tests.llm.data import ODD, documents, words

TEXTS = [*ODD, "end<|endoftext|> here <|endoftext|>", "two  spaces   \n\n and don't  ", " ".join(words(3000, 1))]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_counts_equal_the_library(spark, path):
    rows = sorted(token_counts.token_counts(documents(spark, TEXTS), path).collect())
    ids = expected(path, TEXTS)
    assert [tuple(r) for r in rows] == [
        (i, len((t or "").encode()), len(x), len(x) > 1024) for i, (t, x) in enumerate(zip(TEXTS, ids))]


def test_any_text_is_counted_and_encoded_like_the_library(path):
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    tokenizer, counter, encoder = Tokenizer.from_str(spec), token_counts.TokenCounter(spec), token_files.Encoder(spec)

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.sampled_from("ab Zé's\xa0\n\t\r 0९語.,!\x1c\x85　​"), max_size=40))
    def check(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert counter.count(text) == len(ids)
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == ids

    check()


def test_mixed_white_space_is_encoded_like_the_library(path):
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    tokenizer, counter, encoder = Tokenizer.from_str(spec), token_counts.TokenCounter(spec), token_files.Encoder(spec)
    texts = ["a \xa0 \xa0 b", *("a" + "".join(s) + end for n in range(6) for s in itertools.product(" \xa0\n", repeat=n) for end in ("", "b"))]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert counter.count(text) == len(ids), repr(text)
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == ids, repr(text)


@pytest.mark.parametrize("length", [7, 2048])
def test_token_files_round_trip(spark, path, tmp_dir, length):
    docs = documents(spark, TEXTS).repartition(3)
    manifest = token_files.write_token_files(docs, path, tmp_dir, length=length)
    rows = sorted(token_files.read_token_files(manifest).collect())
    at, wanted = 0, []
    for i, ids in enumerate(expected(path, TEXTS)):
        wanted.append((i, at, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes())))
        at += len(ids) + 1
    assert [tuple(r) for r in rows] == wanted


def test_empty_table(spark, path, tmp_dir):
    none = documents(spark, ["x"]).limit(0)
    assert token_counts.token_counts(none, path).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, path, tmp_dir)).count() == 0
