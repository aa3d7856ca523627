"""Exact token ids at corpus speed: a memo of encoded words in front of a ``tokenizers`` file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Pieces that pre-tokenizers never join with what precedes them: a word up to its punctuation, a line break
#: before a word, and otherwise all up to the next white space.
_PIECE = re.compile(rf" ?[{_LETTERS}]+(?=[\s.,!?;:|$#%&*]|$)|\n(?=[{_LETTERS}])|\s*\S+|\s+")
#: The same for files that drop case and white space: plain words, and otherwise all up to the next white space.
_FOLDED = re.compile(rf"[{_LETTERS}]+(?=[\s.,!?;:|$#%&*]|$)|\S+")
_PLAIN = re.compile("[a-zß-öø-ÿ]+")
_SLICE_CHARS = 2_000_000
#: The library returns far more than ids for each word, so it gets few words at once.
_LIBRARY_WORDS = 4_096


class _Memo(dict):
    """Ids by word; a lookup of an unknown word gives none and notes the word."""

    def __init__(self) -> None:
        self.wanted: set[str] = set()

    def __missing__(self, word: str) -> None:
        self.wanted.add(word)


class IdEncoder:
    """Encodes whole texts as the library does, with ``add_special_tokens=False``.

    A corpus repeats most of its words, and a byte-pair encoding treats each word on its own, so the ids of
    each word are looked up before the library is asked. Texts that hold a special token, or one of the
    separator characters that regular expression engines classify differently, go to the library whole.
    ``memo`` bounds the number of words remembered from one slice of texts to the next, about 200 bytes each. Those met
    first are kept, as common words come early. It changes speed, never ids.
    """

    def __init__(self, path: str, memo: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = ["\x1c", "\x1d", "\x1e", "\x1f", *special]
        self.plain = None
        if self.tokenizer.encode(" A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids:
            # Words of lower-case Latin letters pass normalising and splitting unchanged, so they go straight to the model,
            # which is held once. It reads bytes, each written as a letter of its own; ASCII letters stand for themselves.
            self.plain = Tokenizer(self.tokenizer.model)
            as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self.letters = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))})
        self.memo = memo
        self.known = _Memo()

    def _library(self, texts: list[str], plain: bool = False) -> list[bytes]:
        tokenizer = self.plain if plain else self.tokenizer
        return [
            array("I", e.ids).tobytes()
            for i in range(0, len(texts), _LIBRARY_WORDS)
            for e in tokenizer.encode_batch_fast(texts[i : i + _LIBRARY_WORDS], add_special_tokens=False)
        ]

    def _pieces(self, text: str) -> list[str]:
        if any(map(text.__contains__, self.whole)):
            return []
        if not self.plain:
            return _PIECE.findall(text)
        try:
            text.encode("latin-1")  # in these letters, lower case doesn't depend on what surrounds them
        except UnicodeEncodeError:
            return _FOLDED.findall(text)
        return _FOLDED.findall(text.lower())

    def _slice(self, texts: list[str]) -> list[bytes]:
        known = self.known
        pieces = list(map(self._pieces, texts))
        found = [list(map(known.__getitem__, p)) for p in pieces]
        plain = list(filter(_PLAIN.fullmatch, known.wanted)) if self.plain else []
        others = list(known.wanted.difference(plain))
        known.update(zip(others, self._library(others), strict=True))
        letters = [w if w.isascii() else w.translate(self.letters) for w in plain]
        known.update(zip(plain, self._library(letters, plain=True), strict=True))
        known.wanted.clear()
        ids = []
        for text, words, parts in zip(texts, pieces, found, strict=True):
            at = -1
            for _ in range(parts.count(None)):
                at = parts.index(None, at + 1)
                parts[at] = known[words[at]]
            ids.append(b"".join(parts) if words else self._library([text])[0])
        while len(known) > self.memo:
            known.popitem()
        return ids

    def forget(self) -> None:
        """Give back the memory of the remembered words."""
        self.known = _Memo()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; a null text has none."""
        out: list[np.ndarray] = []
        batch: list[str] = []
        size = 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size > _SLICE_CHARS:
                out += [np.frombuffer(b, "<u4") for b in self._slice(batch)]
                batch, size = [], 0
        return out + [np.frombuffer(b, "<u4") for b in self._slice(batch)]


@lru_cache(maxsize=2)
def id_encoder(path: str, memo: int = 400_000) -> IdEncoder:
    """One encoder per worker process and file, kept between tasks."""
    return IdEncoder(path, memo)
