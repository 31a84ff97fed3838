"""Counting the tokens of documents without producing token ids.

Byte-pair encoding is run as merges on a linked list of symbols with a heap of
mergeable neighbours: the pair of lowest rank is merged first.  Every merge
removes one symbol, so the count is the number of bytes minus the merges.
"""

from __future__ import annotations

import heapq
import json
import os

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from deedflow.llm.chunks import KEPT_CHARS, pieces, split_special
from deedflow.llm.tables import map_slices, read_table, strings

#: How byte-level vocabularies divide a piece before merging: contractions, letters, digits, the rest.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class TokenCounter(dict):
    """Token counts by piece of text; a piece not seen yet is counted and kept."""

    def __init__(self, tokenizer_json: str, kept: int = 700_000):
        super().__init__()
        spec = json.loads(tokenizer_json)
        ids = spec["model"]["vocab"]
        self.bytes = [ids[s] for s in byte_symbols()]
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        self.special = split_special([t["content"] for t in spec.get("added_tokens", [])])
        self.kept = kept

    def merged(self, word: bytes) -> int:
        """The number of symbols left when no neighbours of ``word`` can be merged."""
        symbols = [self.bytes[b] for b in word]
        left = count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        merges = self.merges
        heap = []
        for at in range(count - 1):
            pair = symbols[at], symbols[at + 1]
            if pair in merges:
                heap.append((merges[pair][0], at, pair))
        heapq.heapify(heap)
        while heap:
            _, at, pair = heapq.heappop(heap)
            other = after[at]
            if other >= count or (symbols[at], symbols[other]) != pair:
                continue  # one of the two was merged with another neighbour
            symbols[at], symbols[other] = merges[pair][1], -1
            after[at] = following = after[other]
            left -= 1
            if following < count:
                before[following] = at
                pair = symbols[at], symbols[following]
                if pair in merges:
                    heapq.heappush(heap, (merges[pair][0], at, pair))
            previous = before[at]
            if previous >= 0:
                pair = symbols[previous], symbols[at]
                if pair in merges:
                    heapq.heappush(heap, (merges[pair][0], previous, pair))
        return left

    def __missing__(self, piece: str) -> int:
        count = sum(self.merged(word.encode()) for word in WORDS.findall(piece))
        if len(piece) <= KEPT_CHARS and len(self) < self.kept:  # the pieces met first are mostly the frequent ones
            self[piece] = count
        return count

    def count(self, text: str) -> int:
        """The number of tokens of a text; special tokens written in it count as one each."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) // 2 + sum(sum(map(self.__getitem__, pieces(part))) for part in parts[::2])


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    Takes a byte-level BPE vocabulary in the ``tokenizers`` JSON format and
    counts as that library does without added special tokens.  A null text
    counts as empty (0 bytes, 0 tokens); repeated rows each give a row; only
    ``doc_id`` and ``text`` are read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        counter = TokenCounter(spec.value)

        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = strings(batch.column("text"))
            tokens = [counter.count(text) for text in texts]
            return pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([n > limit for n in tokens], pa.bool_()),
            })

        return count

    return map_slices(docs.select("doc_id", "text"), make,
                      "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of ``documents`` under the 50k byte-level vocabulary of $TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, folder, "documents"), path)
