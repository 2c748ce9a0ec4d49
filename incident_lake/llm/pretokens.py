"""Splitting of texts into pre-tokens, the units that byte-level BPE merges within."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import regex

# Contractions, then runs of letters, digits or signs with one blank before them, then white space.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_END = regex.compile(r"\S(?=\s)")
SPACE_RUN = re.compile(r"\s\s")
PIECE_CHARS = 1 << 19


def split_pretokens(text: str) -> list[str]:
    return PATTERN.findall(text)


def text_pieces(text: str) -> Iterator[str]:
    """A text in pieces of bounded size, cut only where a word ends before white space."""
    start = 0
    while start < len(text):
        cut = WORD_END.search(text, start + PIECE_CHARS) if len(text) - start > PIECE_CHARS else None
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


def text_parts(text: str) -> Iterator[list[str]]:
    """A text in parts that have the same pre-tokens alone as in their place, in lists of bounded size.

    Where white space never comes twice in a row, a pre-token starts at each blank: such a text is cut there,
    which takes a fraction of the time, and most parts are one pre-token. Any other is cut into pre-tokens.
    """
    for piece in text_pieces(text):
        if "\0" in piece or SPACE_RUN.search(piece):
            yield split_pretokens(piece)
        else:
            yield piece.replace(" ", "\0 ").split("\0")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
