"""Token ids of whole texts, one Arrow batch at a time.

A tokenizer that splits at white space gives a word the same ids wherever it stands, so
each distinct word of a batch is encoded once by the tokenizers library and its ids are
copied to every place it occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the letters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordTokens:
    """Encodes batches of texts with a tokenizer whose tokens never cross white space."""

    separator: str | None = None  # ASCII white space; words that hold other white space are encoded by the full rules

    def __init__(self, path: str, remembered: int = 1_000_000, chars: int = 4_000_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merged = self.tokenizer.model.tokenize
        self.letters = dict(enumerate(byte_letters()))
        self.remembered, self.chars = remembered, chars
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.pieces: dict[str, list[int]] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def piece(self, letters: str) -> list[int]:
        """Ids of a run of lower-case letters or of punctuation, straight from the merges."""
        ids = self.pieces.get(letters)
        if ids is None:
            plain = letters.isascii() and (letters.isalpha() or letters.isprintable() and " " not in letters)
            spelt = letters if plain else letters.encode().decode("latin-1").translate(self.letters)
            ids = self.pieces[letters] = [t.id for t in self.merged(spelt)]
        return ids

    def word(self, word: str) -> list[int]:
        """Ids of one word; only plain Latin words, with or without punctuation behind, skip the full rules."""
        core = word.rstrip(punctuation)
        if core.isalpha() and (core.isascii() or max(core) < "\u0130"):
            ids = self.piece(core.lower())
            return ids if len(core) == len(word) else ids + self.piece(word[len(core):])
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def words(self, words: list[str]) -> list:
        return [self.word(w) for w in words]

    def learn(self, words: list[str]) -> None:
        first = len(self.index)
        encoded = self.words(words)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        self.index.update(zip(words, range(first, first + len(words))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn; null and empty texts have none."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= self.chars:
                yield from self.encode_together(held)
                held, size = [], 0
        yield from self.encode_together(held)

    def encode_together(self, texts: list[str]) -> Iterator[np.ndarray]:
        column = pa.array([text or None for text in texts], pa.large_string())  # an empty text has no words
        split = pc.split_pattern(column, self.separator) if self.separator else pc.ascii_split_whitespace(column)
        counts = pc.list_value_length(split).fill_null(0).to_numpy()
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.index) > self.remembered:
            self.forget()
        new = [word for word in words if word not in self.index]
        if new:
            self.learn(new)
        known = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        places = known[coded.indices.to_numpy()]
        starts = self.starts[places]
        lengths = self.starts[places + 1] - starts
        ids = self.ids[spans(starts, lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        for start, end in zip([0, *ends.tolist()], ends.tolist()):
            yield ids[start:end]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``length`` places, for each pair in turn."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)
