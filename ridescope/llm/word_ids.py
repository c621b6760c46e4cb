"""Token ids of texts from those of their words, for tokenizers that drop white space.

Such a tokenizer never looks past white space, so the ids of a text are those of its words in turn. Each
different word is encoded once and kept in one table for all tasks of a worker; the texts themselves are only
looked up, a few megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(texts: pa.Array, size: int = 5_000_000) -> Iterator[pa.Array]:
    """``texts`` in turn, in slices of about ``size`` bytes; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop


class WordIds:
    """Ids of words by ``encode``, which takes a list of words and returns all their ids and how many each has.

    Words and ids together take about ``limit`` bytes at most; beyond it, only words that came up again stay.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 25_000_000):
        self.encode, self.limit = encode, limit
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.again = np.zeros(0, bool)  # whether a word came up again since it was learned or last kept

    def _forget(self) -> np.ndarray:
        """Keep only words that came up again. Returns the new place of each of them, by its old one."""
        kept = self.again
        self.ids, ends = self._ids_of(np.flatnonzero(kept))
        self.words, self.ends = self.words.filter(pa.array(kept)), np.concatenate([np.zeros(1, np.int64), ends])
        self.again = np.zeros(len(self.words), bool)
        return np.cumsum(kept) - 1

    def _ids_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``places`` of the table in one array, and where in it each word ends."""
        first, counts = self.ends[places], self.ends[places + 1] - self.ends[places]
        ends = np.cumsum(counts)
        return self.ids[np.arange(counts.sum()) + np.repeat(first - ends + counts, counts)], ends

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the table holds each of the different ``words``, after learning those it lacks."""
        places = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False).copy()
        known = places >= 0
        self.again[places[known]] = True
        new = words.filter(pa.array(~known))
        if len(new):
            if self.words.nbytes + self.ids.nbytes + self.ends.nbytes > self.limit:
                places[known] = self._forget()[places[known]]
            places[~known] = np.arange(len(self.words), len(self.words) + len(new))
            ids, counts = zip(*[self.encode(new.slice(at, 2000).to_pylist()) for at in range(0, len(new), 2000)])
            self.words, self.ids = pa.concat_arrays([self.words, new]), np.concatenate([self.ids, *ids], dtype=np.int32)
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))])
            self.again = np.concatenate([self.again, np.zeros(len(new), bool)])
        return places

    def encode_texts(self, texts: pa.Array, block: int = 2_000_000, step: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and where in it each text ends. Nulls have none.

        Words are looked up ``block`` at a time, and their ids put together for ``step`` of them at a time.
        """
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words, ids, word_ends = split.flatten(), [], [np.zeros(1, np.int64)]
        for at in range(0, len(words), block):
            some = words.slice(at, block).dictionary_encode()
            places, indices = self._places(some.dictionary), some.indices.to_numpy(zero_copy_only=False)
            for start in range(0, len(indices), step):
                found, ends = self._ids_of(places[indices[start:start + step]])
                ids.append(found)
                word_ends.append(word_ends[-1][-1] + ends)
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.concatenate(word_ends)[bounds[1:]]
