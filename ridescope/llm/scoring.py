"""Probability of whole documents under a subword lattice model of the corpus.

A document is a sequence of words and an end. In each language of the corpus a word's probability is summed
over all the ways to produce it: as a word that the language is known to use, and from the pieces of an
existing vocabulary in every segmentation of the word's lattice. Frequencies of known words are discounted
(by the usual estimates from how many words occur once, twice and so on), and what that frees goes to the
lattice. A document's probability is the sum over the languages of its probability in each.

Word statistics cover all training documents, so their table grows with the corpus. Documents look up their
frequent words in a broadcast table of at most ``head_words`` words, and the others by a join; as no word in
that join is frequent, no key in it is hot.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.language import held_out
from ridescope.llm.lattice import Lattice, fit_pieces, vocabulary_pieces, words_seen
from ridescope.storage import materialize


@dataclass
class WordModel:
    """Totals of the training documents by language: tokens and documents, and the discounts of rare words."""

    docs: np.ndarray
    tokens: np.ndarray
    discounts: np.ndarray
    freed: np.ndarray
    vocabulary: int

    def log_end(self) -> np.ndarray:
        """log10 probability of each language and of the end of a document in it."""
        return np.log10(self.docs / self.docs.sum()) + np.log10((self.docs + 1) / (self.tokens + 2))


def discounts_of(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What to take off a frequency of 1, 2 and 3 or more, from the number of words with frequencies 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return [0.5, 0.75, 0.75]
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw, 1)]


def training_model(vocabulary: DataFrame, docs: np.ndarray) -> WordModel:
    """Totals of ``vocabulary`` (``counts`` by language) as one small row."""
    n = len(docs)
    count = lambda condition: F.coalesce(F.sum(condition.cast("long")), F.lit(0))
    of = [F.col("counts")[k] for k in range(n)]
    row = vocabulary.agg(
        F.array(*[F.coalesce(F.sum(c), F.lit(0)) for c in of]).alias("words"),
        F.array(*[F.array(count(c > 0), *[count(c == i) for i in (1, 2, 3, 4)]) for c in of]).alias("types"),
        count(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x) > 0).alias("vocabulary")).first()
    discounts = np.array([discounts_of(*types[1:]) for types in row["types"]])
    freed = [d[0] * t[1] + d[1] * t[2] + d[2] * (t[0] - t[1] - t[2]) for d, t in zip(discounts, row["types"])]
    return WordModel(docs, np.array(row["words"]) + docs, discounts, np.array(freed), row["vocabulary"])


def word_terms(vocabulary: DataFrame, lattice: Lattice, log_p: np.ndarray, model: WordModel) -> DataFrame:
    """What each word adds to a document: ``word``, ``n_all`` and ``terms``.

    The terms are 1 if the word is known, log10 of its training frequency plus one, and its log10
    probability in each language.
    """
    shared = vocabulary.sparkSession.sparkContext.broadcast((lattice, log_p, model))
    n = len(model.docs)

    def score(batches):
        lattice, log_p, model = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 20_000):
                batch = whole.slice(at, 20_000)
                words = batch.column(0).cast(pa.binary()).to_pylist()
                counts = batch.column(1).flatten().to_numpy().reshape(-1, n)
                spelled = np.exp(lattice.log_likelihood([b" " + word for word in words], log_p))
                off = np.where(counts > 0, model.discounts[np.arange(n), np.clip(counts, 1, 3) - 1], 0)
                p = (counts - off + (model.freed + 1) * spelled) / (model.tokens + 2)
                total = counts.sum(axis=1)
                # A very long word can be too rare for a double; its logarithm is not.
                log = np.log10(p, out=np.full(p.shape, -np.inf), where=p > 0)
                for row in np.flatnonzero(np.isinf(log).any(axis=1)):
                    exact = lattice.log_likelihood([b" " + words[row]], log_p)[0] / math.log(10)
                    log[row] = np.where(np.isinf(log[row]), exact + np.log10((model.freed + 1) / (model.tokens + 2)), log[row])
                terms = np.column_stack([total > 0, np.log10(total + 1), log])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2),
                     pa.ListArray.from_arrays(np.arange(0, terms.size + 1, n + 2, dtype=np.int32), terms.ravel())],
                    names=["word", "n_all", "terms"])

    return vocabulary.select("word", "counts", "n_all").mapInArrow(score, "word string, n_all long, terms array<double>")


def frequent_from(terms: DataFrame, head_words: int) -> int:
    """The frequency from which on there are no more than ``head_words`` words."""
    step = F.floor(F.log2("n_all") * 8)
    sizes = sorted(terms.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("n_all").alias("least"))
                   .collect(), reverse=True)
    held, least = 0, 1 << 62
    for _, n, smallest in sizes:
        held += n
        if held > head_words:
            break
        least = smallest
    return least


def score_documents(docs: DataFrame, training, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    model_file: str | None = None, max_languages: int = 15, head_words: int = 300_000,
                    rounds: int = 2) -> DataFrame:
    """Score every row of ``docs`` under a model of those for which the column ``training`` holds.

    Returns ``id_col``, ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word frequencies) and ``score`` (log10
    probability under the model above). A null text is empty. Repeated rows get a row each. Languages beyond
    the ``max_languages`` most common ones, and rows without one, are modelled together. The language of a
    scored document is not looked at.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    common = [r["lang"] for r in docs.where("training and lang is not null").groupBy("lang").count()
              .orderBy(F.desc("count"), "lang").limit(max_languages).collect()]
    number = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, common)), F.col("lang")), F.lit(0)) - 1,
                        F.lit(len(common))) if common else F.lit(0)
    numbered = docs.withColumn("model", number)
    sizes = {r["model"]: r["count"] for r in numbered.where("training").groupBy("model").count().collect()}
    n = max(sizes, default=0) + 1
    held = docs.select("text", F.when(F.col("training"), number).otherwise(n).alias("model"))
    vocabulary = materialize(words_seen(held).groupBy("word").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("model") == k, F.col("n"))), F.lit(0)) for k in range(n)]).alias("counts"),
        F.sum("n").alias("n_all")), "vocabulary")

    n_docs = np.array([sizes.get(k, 0) for k in range(n)], float)
    model = training_model(vocabulary, n_docs if n_docs.any() else n_docs + 1e-9)
    # The lattice stands in for words that were not seen, so it learns from each known word once.
    known = vocabulary.select("word", F.posexplode("counts").alias("model", "n")).where("n > 0")
    lattice = Lattice(vocabulary_pieces(model_file))
    log_p, _ = fit_pieces(known.select("model", "word", F.lit(1).alias("n")), lattice, n, rounds)
    terms = materialize(word_terms(vocabulary, lattice, log_p, model), "word-terms")

    least = frequent_from(terms, head_words)
    head = terms.where(F.col("n_all") >= least).select("word", "terms").toArrow()
    table = head.column("terms").combine_chunks().flatten().to_numpy().reshape(-1, n + 2)
    shared = docs.sparkSession.sparkContext.broadcast(
        (dict(zip(head.column("word").cast(pa.binary()).to_pylist(), range(len(table)))), table))

    def look_up(batches):
        number, table = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, tokens, sums, rare = [], [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").lower().split()
                at = np.fromiter((number.get(word, -1) for word in words), np.int64, len(words))
                rows.append(row := row + 1)
                tokens.append(len(words) + 1)
                sums.append(table[at[at >= 0]].sum(axis=0))
                rare.append([words[i] for i in np.flatnonzero(at < 0)])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(rows, pa.int64()), pa.array(tokens, pa.int64()),
                pa.array(sums, pa.list_(pa.float64())), pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string()))],
                names=["id", "row", "n_tokens", "sums", "rare"])

    id_type = docs.schema["id"].dataType.simpleString()
    found = materialize(docs.select("id", "text").mapInArrow(
        look_up, f"id {id_type}, row long, n_tokens long, sums array<double>, rare array<string>"), "document-terms")
    rare = (found.select("row", F.explode("rare").alias("word"))
            .join(terms.where(F.col("n_all") < least).select("word", "terms"), "word")
            .groupBy("row").agg(F.array(*[F.sum(F.col("terms")[i]) for i in range(n + 2)]).alias("more")))
    both = found.join(rare, "row", "left").select("id", "n_tokens", F.when(F.col("more").isNull(), F.col("sums")).otherwise(
        F.zip_with("sums", "more", lambda a, b: a + b)).alias("sums"))

    n_train = int(n_docs.sum())
    train_tokens = int(round(model.tokens.sum())) if n_train else 0
    types = model.vocabulary + (1 if n_train else 0)
    by_language = F.array(*[F.col("sums")[k + 2] + float(end) for k, end in enumerate(model.log_end()) if np.isfinite(end)])
    best = F.array_max(by_language)
    return both.select(
        F.col("id").alias(id_col), "n_tokens", (F.col("sums")[0].cast("long") + (1 if n_train else 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("sums")[1] + math.log10(n_train + 1)
         - F.col("n_tokens") * math.log10(train_tokens + types + 1)).alias("base_score"),
        (best + F.log10(F.aggregate(by_language, F.lit(0.0), lambda a, x: a + F.pow(F.lit(10.0), x - best)))).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a lattice model of six sevenths of them.

    Returns ``doc_id``, ``held_out`` (not learned from), ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``.
    """
    back = held_out(F.col("doc_id"), folds=7)
    scores = score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~back)
    return scores.select("doc_id", back.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
