"""Language of a text by piece probabilities summed over all segmentations.

Every language has its own probabilities for the pieces of one public vocabulary, learned from labelled
documents. A text's score for a language is the probability of its words there, each summed over all the
ways to cut it into pieces; see ``lattice``. The prediction is the language with the highest score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.lattice import Lattice, WordScores, count_words, fit_pieces, vocabulary_pieces
from ridescope.llm.word_ids import slices
from ridescope.storage import materialize

UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    lattice: Lattice
    log_p: np.ndarray
    log_share: np.ndarray

    @cached_property
    def words(self) -> WordScores:
        """Word scores that all tasks of a worker share."""
        return WordScores(self.lattice, self.log_p)


def fit_languages(labelled: DataFrame, model_file: str | None = None, max_docs: int = 20_000) -> LanguageModel:
    """Learn a model from ``text`` and ``lang`` of about ``max_docs`` different texts.

    Languages have equal parts in them, and what a rare one leaves goes to the others. Rows without a text or
    language are not used.
    """
    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    by_language = (usable.groupBy("lang").agg(F.count("*").alias("docs"), F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
                   .orderBy("lang").collect())
    languages, docs = [r["lang"] for r in by_language], np.array([r["docs"] for r in by_language], float)
    lattice = Lattice(vocabulary_pieces(model_file))
    if not languages:
        return LanguageModel([], lattice, np.zeros((lattice.n_pieces, 0)), docs)
    numbered = usable.withColumn("model", F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1)
    sample = materialize(sample_texts(numbered, [r["texts"] for r in by_language], max_docs), "language-texts")
    log_p, _ = fit_pieces(materialize(count_words(sample), "language-words"), lattice, len(languages))
    return LanguageModel(languages, lattice, log_p, np.log(docs / docs.sum()))


def sample_texts(numbered: DataFrame, texts: list[int], max_docs: int) -> DataFrame:
    """About ``max_docs`` different texts, chosen by a hash, from as many languages as evenly as they allow.

    ``model`` is the number of a row's language and ``texts`` the number of different texts in each.
    """
    shares, left = [1.0] * len(texts), float(max_docs)
    for done, number in enumerate(sorted(range(len(texts)), key=texts.__getitem__)):
        part = left / (len(texts) - done)
        shares[number] = min(1.0, part / texts[number])
        left -= min(part, texts[number])
    share = F.get(F.array(*map(F.lit, shares)), F.col("model"))
    return numbered.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000_000)) < share * 1_000_000_000).select("model", "text").distinct()


def predict(model: LanguageModel, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
    """The language of each text and its probability among those of the model."""
    found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    # A few texts at a time: their words take many times the room of the texts.
    for at in range(0, len(texts) if model.languages else 0, 200):
        split = [(text or b"").lower().split() for text in texts[at:at + 200]]
        model.words.learn(set().union(*split))
        for i, words in enumerate(split, at):
            if any(map(str.isalpha, (texts[i] or b"").decode())):
                log = model.words.total(words) + model.log_share
                best = int(log.argmax())
                found[i], scores[i] = model.languages[best], float(1 / np.exp(log - log[best]).sum())
    return found, scores


def detect_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for every row of ``docs``; no other column is looked at.

    ``score`` is the probability of the predicted language among those of the model. A text that is null or
    has no letter gets ``und`` and 0, and so does every text if the model knows no language. Ties go to the
    first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def detect(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                found, scores = predict(shared.value, batch.column(1).cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                                 names=["id", "lang_pred", "score"])

    return (docs.select(id_col, text_col).mapInArrow(detect, f"id {id_type}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def keep_recognised(docs: DataFrame, model: LanguageModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose language the model recognises with a score of at
    least ``least``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Only the text goes to Python, and only the verdict comes back.
    @F.arrow_udf("boolean")
    def recognised(texts: pa.Array) -> pa.Array:
        kept = []
        for some in slices(texts, 1_000_000):
            found, scores = predict(shared.value, some.cast(pa.binary()).to_pylist())
            kept += [f != UNKNOWN and s >= least for f, s in zip(found, scores)]
        return pa.array(kept, pa.bool_())

    return docs.where(recognised(F.col(f"`{text_col}`")))


def held_out(id_column: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept back from learning, by a checksum of its id."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them.

    Returns ``doc_id``, ``held_out`` (not learned from), ``lang_pred`` and ``score``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return detect_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
