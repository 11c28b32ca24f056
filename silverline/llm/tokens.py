"""Token ids of texts, with each distinct word encoded once per worker.

A byte-level BPE tokenizer never joins characters across the start of white
space, so a text's ids are the ids of its words put together. Words repeat, so
looking them up is several times faster than encoding whole texts, with the
same ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words kept by one worker, about 200 bytes each; later ones are encoded anew.
MAX_KEPT_WORDS = 500_000
#: Id put behind each document.
END_ID = 2

#: The characters that Unicode counts as white space.
SPACES = "\t-\r \x85\xa0  -     　"
WORDS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
LETTERS = [chr(c) for c in (*range(65, 91), *range(97, 123), *range(0xC0, 0x100)) if c not in (0xD7, 0xF7)]
PLAIN_WORD = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]?)")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder(dict):
    """Maps a word, with the white space before it, to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.marks = {mark: self._whole(mark) for mark in ("", ",", ".", "\n")} | {" ": b""}
        self.letters, self.space = {}, None
        if self.tokenizer.pre_tokenizer:
            self.letters = {ord(c): self._piece(c) for c in LETTERS}
            self.space = self._piece(" a").removesuffix(self._piece("a"))
            if any(self._plain(*PLAIN_WORD.fullmatch(x).groups()) != self._whole(x) for x in (" Étude,", "Words.", "\nNaïve")):
                self.space = None

    def _piece(self, text: str) -> str:
        """What the model sees of a short text."""
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _plain(self, space: str, letters: str, mark: str) -> bytes:
        """The same for letters alone, without the tokenizer's book-keeping."""
        pieces = self.model.tokenize((self.space if space == " " else "") + letters.translate(self.letters))
        return self.marks[space] + b"".join([piece.id.to_bytes(4, "little") for piece in pieces]) + self.marks[mark]

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word) if self.space is not None else None
        ids = self._plain(*plain.groups()) if plain else self._whole(word)
        if len(self) < MAX_KEPT_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """All ids of a text; none for a null."""
        return b"".join(map(self.__getitem__, WORDS.findall(text or "")))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; its words outlive a task."""
    return Encoder(path)
