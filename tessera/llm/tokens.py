"""Token ids of whole texts, worked out once per distinct word and worker."""

from __future__ import annotations

import os
import re
import struct

from tokenizers import Tokenizer

from tessera.llm.text import Memo

# Words of Latin letters and ASCII punctuation, without apostrophes and digits.
_PLAIN = re.compile(r"[a-zß-öø-ÿ!-&(-/:-@\[-`{-~]+")
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[^a-zß-öø-ÿ]+")
_PROBE = "Straße, café--NAÏVE ¿qué? (a_b) $$$ àÉü!"


def _byte_letters() -> list[str]:
    """How byte-level vocabularies write each byte: visible characters as themselves, others from U+0100 on."""
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if 0x21 <= b <= 0x7E or 0xA1 <= b != 0xAD else chr(next(hidden)) for b in range(256)]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Token ids of a text as little-endian unsigned 32-bit numbers.

    Meant for tokenizers that drop white space: their rules never join
    characters across it, so a text's ids are its words' ids in order. Plain
    words go straight to the tokenizer's merge model, which a probe at loading
    proves equal to the full encoding; every other word is encoded in full.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.parts = Memo(self._part)
        self.words = Memo(self._plain_word)
        full = b"".join(map(self._word, _PROBE.encode().split()))
        if b"".join(map(self._plain_word, _PROBE.encode().split())) != full:
            self.words = Memo(self._word)

    def __call__(self, text: bytes) -> bytes:
        # Special tokens are spelled with "<|" and told apart by case; all else is lower-cased anyway.
        words = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.words.__getitem__, words))

    def _part(self, part: str) -> bytes:
        written = part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode()))
        return _packed([token.id for token in self.model.tokenize(written)])

    def _plain_word(self, word: bytes) -> bytes:
        core = word.rstrip(b".,!#$%&*")
        if core.isalpha():
            ids, tail = self.parts[core.decode().lower()], word[len(core) :]
            return ids + self.parts[tail.decode()] if tail else ids
        lower = word.decode("utf-8", "replace").lower()
        if _PLAIN.fullmatch(lower) and "<|" not in lower:
            return b"".join(map(self.parts.__getitem__, _PARTS.findall(lower)))
        return self._word(word)

    def _word(self, word: bytes) -> bytes:
        encoded = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False)
        return _packed(encoded.ids)


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for the vocabulary file ``path``, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
