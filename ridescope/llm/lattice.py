"""Probability of words under a unigram piece model, summed over all their segmentations.

A word can be cut into the pieces of a vocabulary in many ways. Each cut is an edge path through the word's
lattice, from its first byte to its last; a path's probability is the product of its pieces'. The forward
recursion sums all paths in log space. Together with the backward recursion it also tells how often each
piece is expected to occur, from which piece probabilities are learned (expectation maximisation).

Words begin with a space, which pieces at the start of a word carry too. Every single byte is a piece, so
every word has a segmentation.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vocabulary_pieces(model_file: str | None = None) -> list[bytes]:
    """Lower-case pieces of a sentencepiece vocabulary in its own order, then all single bytes that it lacks.

    ``model_file`` is by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = dict.fromkeys(p for p in texts if p == p.lower() and b" " not in p[1:])
    return list(pieces | dict.fromkeys(bytes([i]) for i in range(256)))


def log_prior(n_pieces: int, n_models: int = 1) -> np.ndarray:
    """First log probabilities, falling with a piece's place in the vocabulary."""
    weights = 1 / (np.arange(n_pieces) + 10.0)
    return np.repeat(np.log(weights / weights.sum())[:, None], n_models, axis=1)


class Lattice:
    """All cuts of many words at once, for the pieces of one vocabulary."""

    def __init__(self, pieces: list[bytes]):
        nodes, piece_at = [{}], [-1]
        for number, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                if byte not in nodes[node]:
                    nodes[node][byte] = len(nodes)
                    nodes.append({})
                    piece_at.append(-1)
                node = nodes[node][byte]
            piece_at[node] = number
        # Only nodes with children need a row of the step table; row 0 leads nowhere.
        rows = {node: row for row, node in enumerate((n for n, children in enumerate(nodes) if children), 1)}
        self.steps = np.zeros((len(rows) + 1, 256), np.int32)
        self.row_of = np.array([rows.get(node, 0) for node in range(len(nodes))], np.int32)
        self.piece_at, self.n_pieces = np.array(piece_at, np.int32), len(pieces)
        for node, row in rows.items():
            for byte, child in nodes[node].items():
                self.steps[row, byte] = child

    def edges(self, words: list[bytes]):
        """Edges ``first node, last node, piece, step`` sorted by step and last node, and each word's end node.

        A word of ``n`` bytes has ``n + 1`` nodes. An edge's step is the place of its last node in its word.
        """
        text = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        word = np.repeat(np.arange(len(words)), lengths)
        stop, begin = ends[word], (ends - lengths)[word]
        at = np.arange(len(text))
        row, depth, found = np.full(len(text), self.row_of[0], np.int32), 0, []
        while len(at):
            inside = at + depth < stop[at]
            at, row = at[inside], row[inside]
            node = self.steps[row, text[at + depth]]
            at, node = at[node > 0], node[node > 0]
            depth += 1
            piece = self.piece_at[node]
            full = piece >= 0
            found.append((at[full], np.full(full.sum(), depth), piece[full]))
            row = self.row_of[node]
            at, row = at[row > 0], row[row > 0]
        at, size, piece = map(np.concatenate, zip(*found))
        first = at + word[at]
        step = at + size - begin[at]
        order = np.lexsort((first + size, step))
        return first[order], (first + size)[order], piece[order], step[order], ends + np.arange(len(words))

    @staticmethod
    def _sweep(total: np.ndarray, source, target, weight, step) -> None:
        """Sum the weighted paths into ``total``, node by node, for edges sorted by step and target."""
        cuts = np.flatnonzero(np.diff(step, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(step)]):
            nodes = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            total[target[a:b][nodes]] = np.logaddexp.reduceat(total[source[a:b]] + weight[a:b], nodes, axis=0)

    def log_likelihood(self, words: list[bytes], log_p: np.ndarray) -> np.ndarray:
        """Natural log probability of each word under each model; ``log_p`` is pieces x models."""
        first, last, piece, step, ends = self.edges(words)
        total = np.zeros((int(ends[-1]) + 1, log_p.shape[1]))
        self._sweep(total, first, last, log_p[piece], step)
        return total[ends]

    def expected_counts(self, words: list[bytes], counts: np.ndarray, log_p: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``words``, each occurring ``counts`` times, under one model."""
        first, last, piece, step, ends = self.edges(words)
        weight = log_p[piece, None]
        forward, backward = np.zeros((2, int(ends[-1]) + 1, 1))
        self._sweep(forward, first, last, weight, step)
        lengths = np.diff(ends, prepend=-1)
        word = np.repeat(np.arange(len(words)), lengths)
        back = ends[word[first]] - first
        order = np.lexsort((first, back))
        self._sweep(backward, last[order], first[order], weight[order], back[order])
        share = np.exp((forward[first] + weight + backward[last] - forward[ends[word[first]]])[:, 0])
        return np.bincount(piece, share * counts[word[first]], self.n_pieces)


def fit_pieces(word_counts: DataFrame, lattice: Lattice, n_models: int = 1, rounds: int = 3,
               smoothing: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Learn piece probabilities from ``word_counts``: ``model`` (a number), ``word`` and ``n``.

    Each round, tasks add up the expected counts of their words; what reaches the driver is one number for
    each piece and model. Returns the natural log probabilities (pieces x models) and each model's number of
    pieces.
    """
    spark = word_counts.sparkSession
    shared = spark.sparkContext.broadcast(lattice)
    log_p, totals = log_prior(lattice.n_pieces, n_models), np.zeros(n_models)
    for _ in range(rounds):
        current = spark.sparkContext.broadcast(log_p)

        def expect(batches):
            sums = np.zeros((n_models, lattice_size))
            for batch in batches:
                model, n = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                words = np.array([b" " + w for w in batch.column(1).cast(pa.binary()).to_pylist()], dtype=object)
                for m in np.unique(model):
                    mine = np.flatnonzero(model == m)
                    for at in range(0, len(mine), 20_000):
                        some = mine[at:at + 20_000]
                        sums[m] += shared.value.expected_counts(words[some].tolist(), n[some], current.value[:, m])
            model, piece = np.nonzero(sums)
            yield pa.RecordBatch.from_pydict({"model": pa.array(model, pa.int32()), "piece": pa.array(piece, pa.int32()),
                                              "n": sums[model, piece]})

        lattice_size = lattice.n_pieces
        found = (word_counts.select(F.col("model").cast("int"), "word", F.col("n").cast("double"))
                 .mapInArrow(expect, "model int, piece int, n double").groupBy("model", "piece").agg(F.sum("n").alias("n"))
                 .toPandas())
        sums = np.full((lattice_size, n_models), smoothing)
        np.add.at(sums, (found["piece"].to_numpy(), found["model"].to_numpy()), found["n"].to_numpy())
        totals = sums.sum(axis=0)
        log_p = np.log(sums / totals)
        current.unpersist()
    return log_p, totals


class WordScores:
    """Log probabilities of words under every model, each worked out once and remembered up to ``limit`` words."""

    def __init__(self, lattice: Lattice, log_p: np.ndarray, limit: int = 300_000):
        self.lattice, self.log_p, self.limit = lattice, log_p, limit
        self.number: dict[bytes, int] = {}
        self.table = np.zeros((0, log_p.shape[1]))

    def learn(self, words: set[bytes]) -> None:
        new = [word for word in words if word not in self.number]
        if len(self.number) + len(new) > self.limit:
            self.number, self.table, new = {}, self.table[:0], list(words)
        if new:
            found = [self.lattice.log_likelihood([b" " + word for word in new[at:at + 20_000]], self.log_p)
                     for at in range(0, len(new), 20_000)]
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.table = np.concatenate([self.table, *found])

    def total(self, words: list[bytes]) -> np.ndarray:
        """Log probability under every model of ``words`` together; all must have been learned."""
        return self.table[np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))].sum(axis=0)


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each lower-cased ``word`` of ``text`` by ``model``, a number that each row of
    ``docs`` has.
    """
    return words_seen(docs).groupBy("model", "word").agg(F.sum("n").alias("n"))


def words_seen(docs: DataFrame, flush_at: int = 300_000) -> DataFrame:
    """As ``count_words``, but still in parts: tasks add up what they see and pass it on whenever they hold
    ``flush_at`` words, so a frequent word makes no more than a few rows for each task.
    """
    def count(batches):
        held: dict[int, Counter] = defaultdict(Counter)
        for batch in batches:
            for model, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                held[model].update((text.as_py() or b"").lower().split())
                if len(held[model]) > flush_at:
                    yield rows(model, held.pop(model))
        for model, words in held.items():
            yield rows(model, words)

    def rows(model, words):
        return pa.RecordBatch.from_pydict({
            "model": pa.array(np.full(len(words), model), pa.int32()),
            "word": pa.array(list(words), pa.binary()).cast(pa.string()), "n": pa.array(list(words.values()), pa.int64())})

    return docs.select(F.col("model").cast("int"), "text").mapInArrow(count, "model int, word string, n long")
