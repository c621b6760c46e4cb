"""Document quality: plain counts of junk signs, and a classifier trained on labelled documents.

The classifier is a logistic regression on hashed features: words, pairs of neighbouring words, and the
pieces of 3 and 4 characters of each word (as bytes), all as frequencies per word. It is trained on a
bounded sample of labelled documents, and its output is calibrated to a probability on a part of the sample
that training did not see. Documents are scored in Arrow batches and kept if that probability reaches a
fixed threshold.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
BITS = 18
MASK = np.uint64((1 << BITS) - 1)
PAIR = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words in runs of ``window`` words that the text has twice or more, first ones included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * PAIR + hashes[i:i + n]
    in_order = np.sort(runs)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return 0
    # Equal hashes are only a hint; the words decide.
    starts = np.flatnonzero(np.isin(runs, twice)).tolist()
    keys = [tuple(words[i:i + window]) for i in starts]
    counts = Counter(keys)
    covered = np.zeros(len(words) + 1, np.int64)
    for start, key in zip(starts, keys):
        if counts[key] > 1:
            covered[start] += 1
            covered[start + window] -= 1
    return int((np.cumsum(covered) > 0).sum())


def text_counts(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated runs."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of some words; feature numbers of the words and their pieces; and the word each of these belongs to."""
    hashes = np.array([xxhash.xxh64_intdigest(word, 1) for word in words], np.uint64)
    text = np.frombuffer(b"".join([b"<%b>" % word for word in words]), np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    features, owners = [hashes & MASK], [np.arange(len(words))]
    for size in (3, 4):
        n = max(0, len(text) - size + 1)
        piece = np.full(n, size, np.uint64)
        for i in range(size):
            piece = (piece << np.uint64(8)) | text[i:i + n]
        inside = word[:n] == word[size - 1:size - 1 + n]
        features.append((piece[inside] * PAIR) >> np.uint64(64 - BITS))
        owners.append(word[:n][inside])
    return hashes, np.concatenate(features), np.concatenate(owners)


def pair_features(hashes: np.ndarray) -> np.ndarray:
    """Feature numbers of neighbouring words, from the words' hashes."""
    mixed = (hashes[:-1] * PAIR) ^ hashes[1:]
    return (mixed * PAIR) >> np.uint64(64 - BITS)


def document_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and their frequencies per word."""
    counts = Counter(words)
    hashes, features, owners = word_features(list(counts))
    number = dict(zip(counts, range(len(counts))))
    pairs = pair_features(hashes[[number[word] for word in words]])
    often = np.array(list(counts.values()), float)[owners]
    found, at = np.unique(np.concatenate([features, pairs]), return_inverse=True)
    total = np.bincount(at, np.concatenate([often, np.ones(len(pairs))]), len(found))
    return found.astype(np.int32), (total / len(words)).astype(np.float32)


@dataclass
class QualityModel:
    """Feature weights; ``slope`` and ``offset`` turn a text's mean weight per word into calibrated log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    @cached_property
    def words(self) -> WordWeights:
        """Word weights that all tasks of a worker share."""
        return WordWeights(self.weights)

    def probabilities(self, texts: list[list[bytes]]) -> list[float]:
        """Probability that each text is good, from its words; that of the labelled documents at large without
        words.
        """
        self.words.learn(set().union(*texts))
        odds = [self.slope * self.words.total(words) / max(1, len(words)) + self.offset for words in texts]
        return (1 / (1 + np.exp(-np.clip(odds, -50, 50)))).tolist()


class WordWeights:
    """Hashes and summed feature weights of words, each worked out once and remembered up to ``limit`` words."""

    def __init__(self, weights: np.ndarray, limit: int = 800_000):
        self.weights, self.limit, self.number = weights, limit, {}
        self.hashes, self.sums = np.zeros(0, np.uint64), np.zeros(0)

    def learn(self, words: set[bytes]) -> None:
        new = [word for word in words if word not in self.number]
        if len(self.number) + len(new) > self.limit:
            self.number, self.hashes, self.sums, new = {}, self.hashes[:0], self.sums[:0], list(words)
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            hashes, features, owners = word_features(new)
            self.hashes = np.concatenate([self.hashes, hashes])
            self.sums = np.concatenate([self.sums, np.bincount(owners, self.weights[features], len(new))])

    def total(self, words: list[bytes]) -> float:
        """Summed weights of the words and of their pairs; all must have been learned."""
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        return float(self.sums[at].sum() + self.weights[pair_features(self.hashes[at])].sum())


def fit_logistic(rows: np.ndarray, features: np.ndarray, values: np.ndarray, good: np.ndarray,
                 rounds: int = 60, rate: float = 0.5, decay: float = 1e-6) -> np.ndarray:
    """Weights of a logistic regression on sparse rows, by gradient steps scaled for each feature; the last one
    is the bias.
    """
    weights, seen = np.zeros((1 << BITS) + 1), np.full((1 << BITS) + 1, 1e-10)
    for _ in range(rounds):
        odds = np.bincount(rows, values * weights[features], len(good)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -50, 50))) - good
        slope = np.append(np.bincount(features, values * error[rows], 1 << BITS), error.sum()) / len(good) + decay * weights
        seen += slope ** 2
        weights -= rate * slope / np.sqrt(seen)
    return weights


def calibrate(odds: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that make log-odds match how often ``good`` holds (Newton's method on smoothed targets)."""
    n_good = good.sum()
    target = np.where(good > 0, (n_good + 1) / (n_good + 2), 1 / (len(good) - n_good + 2))
    scale = np.abs(odds).mean() or 1.0
    x, found = np.column_stack([odds / scale, np.ones(len(odds))]), np.zeros(2)
    ridge = np.array([1.0, 1e-3])  # a handful of documents says little about the slope

    def loss(w):
        z = x @ w
        return (np.logaddexp(0, z) - target * z).sum() + (ridge * w ** 2).sum() / 2

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -50, 50)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, x.T @ (p - target) + ridge * found)
        while loss(found - step) > loss(found) and np.abs(step).max() > 1e-9:
            step /= 2
        found = found - step
    return float(found[0] / scale), float(found[1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 4000) -> QualityModel | None:
    """Learn from about ``max_docs`` documents of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``,
    ``quality``) marks 1 or 0.

    They are chosen by a hash of their id. A quarter of them serves to calibrate. None if the labels do not
    show both good and bad documents.
    """
    usable = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, max_docs / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def features(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            rows = [(quality, *document_features(words)) for quality, text in zip(batch.column(0).to_pylist(), texts)
                    if (words := (text or b"").split())]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                pa.array([r[2] for r in rows], pa.list_(pa.float32()))], names=["quality", "features", "values"])

    # At most ``max_docs`` rows or so; the sampled labels are few enough to be sent to every task.
    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select(F.col("quality").cast("int"), "text").mapInArrow(features, "quality int, features array<int>, values array<float>")
             .toArrow())
    good = found.column(0).to_numpy().astype(float)
    held = np.arange(len(good)) % 4 == 3
    if not all(0 < part.sum() < len(part) for part in (good[held], good[~held])):
        return None
    features, values = [found.column(i).combine_chunks() for i in (1, 2)]
    rows = np.repeat(np.arange(len(good)), np.diff(features.offsets.to_numpy()))
    features, values = features.flatten().to_numpy(), values.flatten().to_numpy()
    used = ~held[rows]
    weights = fit_logistic((np.cumsum(~held) - 1)[rows[used]], features[used], values[used], good[~held])
    odds = np.bincount(rows, values * weights[features], len(good)) + weights[-1]
    slope, offset = calibrate(odds[held], good[held])
    return QualityModel(weights[:-1], slope, slope * float(weights[-1]) + offset)


def judge_documents(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (fewer than 10 words, or over a fifth of them in repeated runs), ``quality`` (the
    calibrated probability) and ``kept``. A null or empty text has no words and fails. Without a model,
    ``quality`` is null and only the counts decide.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def judge(batches):
        model = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()]
                words = [text.split() for text in texts]
                counts = zip(*map(text_counts, texts, words))
                quality = model.probabilities(words) if model else [None] * len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *[pa.array(c, pa.int64()) for c in counts], pa.array(quality, pa.float64())],
                    names=["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "quality"])

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (docs.select(id_col, text_col).mapInArrow(
        judge, f"id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, quality double")
        .withColumnRenamed("id", id_col).withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(F.col("quality") >= threshold, F.lit(True))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junk counts and quality verdict of every document, by a classifier trained on the ``labels`` table.

    Returns the columns of ``judge_documents``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_documents(docs, fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
