"""Tokenizers inside tasks: one per process and file, with a memory of words already split."""

from __future__ import annotations

import functools
import os
import re
from array import array

MOST_WORDS = 500_000
#: Lower-case Latin letters, then ASCII punctuation but no apostrophe.  Normalising these changes nothing, and each
#: of the two is one unit to the tokenizer.
LATIN = re.compile(r"([a-zß-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


@functools.cache
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file; each Spark task uses one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Token ids of texts, as unsigned 32-bit integers, for lower-casing tokenizers that drop white space.

    Such a tokenizer gives a text the ids of its words, one after another, so each distinct word is
    encoded once.  Words of Latin letters go straight to the tokenizer's merge rules, in lower case and
    without the punctuation behind them, which is encoded on its own.  The memory starts anew at
    ``MOST_WORDS`` words.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = LATIN.fullmatch(text.lower())
        if not plain:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        elif plain[1] != text:
            ids = self[plain[1].encode()]
            if plain[2]:
                ids += self[plain[2].encode()]
        else:
            if not text.isascii():
                text = word.decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.merge(text)]).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        if len(self) > MOST_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode().split()))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
