"""Token ids of whole columns of text, by a public tokenizer file.

For tokenizers that drop white space and never join text across it, a text's ids are the
ids of its words in order. Each task keeps the ids of words it has met, so a frequent
word is encoded once and a text becomes ids by array look-ups.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np

from tablekit.llm.text_arrays import Texts, Words, hash_spans, lower_ascii, words_of

WORD_TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 1_000_000
"""Words kept per task; beyond it the cache starts afresh, results do not change."""


def tokenizer_path(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?*#$%&()-")] = True

# Byte-level vocabularies write each byte as one visible character: printable bytes stand
# for themselves, the others follow from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_VISIBLE = dict(zip(_PRINTABLE, map(chr, _PRINTABLE)))
_VISIBLE |= {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordEncoder:
    """Ids of texts for a lower-casing byte-level tokenizer that treats every word by
    itself and always parts ASCII letters from punctuation."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._clear()

    def _ids(self, word: str) -> list[int]:
        if word.isalpha() and (word.isascii() or max(word) < "\u0250"):  # one pre-token: only the merges are needed
            text = word.lower()
            if not text.isascii():
                text = unicodedata.normalize("NFC", word).lower().encode().decode("latin-1").translate(_VISIBLE)
            return [t.id for t in self._model.tokenize(text)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _clear(self) -> None:
        self._known = np.zeros(0, np.uint64)  # sorted word hashes
        self._start = np.zeros(0, np.int64)  # where each one's ids lie in the pool
        self._count = np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.uint32)

    def _learn(self, texts: Texts, start, end, hashes) -> None:
        fresh, at = np.unique(hashes, return_index=True)
        data = texts.data.tobytes()
        words = [data[a:b].decode("utf-8", "replace") for a, b in zip(start[at].tolist(), end[at].tolist())]
        ids = [self._ids(word) for word in words]
        count = np.array([len(x) for x in ids], np.int64)
        begin = len(self._pool) + np.cumsum(count) - count
        self._pool = np.concatenate([self._pool, np.array([i for x in ids for i in x], np.uint32)])
        place = np.searchsorted(self._known, fresh)
        self._known = np.insert(self._known, place, fresh)
        self._start = np.insert(self._start, place, begin)
        self._count = np.insert(self._count, place, count)

    @staticmethod
    def _parts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, cut further between letters and punctuation, so that fewer differ:
        starts, ends, hashes without case."""
        words = words_of(texts, lower=False)
        data = texts.data
        letter, mark = _LETTER[data], _MARK[data]
        cut = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
        cut = cut[~np.isin(cut, texts.offsets)]
        start = np.sort(np.concatenate([words.start, cut]))
        end = np.sort(np.concatenate([words.end, cut]))
        plain = lower_ascii(data)
        for at in np.flatnonzero(data == ord("<")):  # may open a special token, where case counts
            word = np.searchsorted(words.start, at, side="right") - 1
            plain[words.start[word] : words.end[word]] = data[words.start[word] : words.end[word]]
        return start, end, hash_spans(plain, start, end)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(all ids in order, n + 1 offsets of the documents in them)."""
        ids, start, after = self._encode(texts)
        return ids, after[np.searchsorted(start, texts.offsets)]

    def encode_words(self, texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(all ids in order, offsets of the words in them and their end)."""
        ids, start, after = self._encode(texts)
        return ids, after[np.searchsorted(start, np.append(words.start, len(texts.data)))]

    def _encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts of the parts of words, offsets of the parts in the ids)."""
        start, end, hashes = self._parts(texts)
        if len(self._known) > CACHED_WORDS:
            self._clear()
        place = np.searchsorted(self._known, hashes)
        new = np.ones(len(hashes), bool)
        if len(self._known):
            new = self._known[np.minimum(place, len(self._known) - 1)] != hashes
        if new.any():
            self._learn(texts, start[new], end[new], hashes[new])
            place = np.searchsorted(self._known, hashes)
        count = self._count[place]
        after = np.concatenate([[0], np.cumsum(count)])
        ids = self._pool[np.repeat(self._start[place] - after[:-1], count) + np.arange(after[-1])]
        return ids, start, after


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    return WordEncoder(path)


def with_end_ids(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents, each followed by ``end_id``."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
