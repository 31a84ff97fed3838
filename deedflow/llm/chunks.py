"""Splitting text into independently tokenized pieces, as byte-level BPE vocabularies do."""

from __future__ import annotations

import re

# Unicode's White_Space characters; Python's own \s also takes four control characters.
SPACE = r"\t-\r \x85\xa0  -     　"

#: A word with the space before it, or white space. No byte-level BPE token crosses such a border,
#: so equal pieces have equal tokens wherever they stand and can be looked up.
PIECE = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: A space that belongs to the white space before it, not to a word.
INNER_SPACE = re.compile(rf" (?<=[{SPACE}] )(?:[{SPACE}]|\Z)")


def pieces(text: str) -> list[str]:
    """Divide a text into pieces whose tokens don't depend on their neighbours."""
    if "  " in text or INNER_SPACE.search(text):
        return PIECE.findall(text)
    first, *rest = text.split(" ")  # each space opens a piece
    return [first, *map(" ".__add__, rest)]


#: Pieces longer than this are tokenized each time they occur and not kept.
KEPT_CHARS = 48


def split_special(special: list[str]) -> re.Pattern | None:
    """A pattern that splits text at special tokens and keeps them, or None when there are none."""
    longest_first = sorted((s for s in special if s), key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
