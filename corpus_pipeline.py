"""From raw documents to the token files of a training mix.

Each stage takes the documents that the stage before it kept, with all their columns. They are written
between stages, so a lost executor costs a part of one stage, and each stage can be inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.decontamination import contaminated, find_passages
from ridescope.llm.language import fit_languages, keep_recognised
from ridescope.llm.mixing import mix_documents
from ridescope.llm.near_copies import near_copy_groups
from ridescope.llm.token_files import tokenize_documents
from ridescope.operators.broadcast import broadcast_if_small
from ridescope.storage import materialize


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those that ``ids`` names. Documents without an id cannot be named and stay."""
    left_out = broadcast_if_small(materialize(ids.select("doc_id").distinct(), "left-out"))
    return docs.join(left_out, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def recognise_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in one of the corpus's languages; texts without letters, or that fit none of them best, go."""
    return keep_recognised(docs, fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies. Of rows that repeat id and text,
    one stays.
    """
    groups = materialize(near_copy_groups(docs), "copy-groups")
    kept = without(docs, groups.where("doc_id <> component_id"))
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents of which less than a twentieth stems from the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = find_passages(docs.select(F.col("doc_id").alias("id"), "text"), benchmark)
    return without(docs, found.where(contaminated()).select(F.col("id").alias("doc_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mix as token files; a row for each document in them."""
    return tokenize_documents(docs)


STAGES = [
    ("language", recognise_language),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder. Returns the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
