"""How far the words of a corpus's sources differ from each other, language by language.

Terms are stretches of letters. One byte table lower-cases A-Z and blanks everything else below 128, so a text
is cut into terms by two calls; the bytes of other scripts count as letters. Tasks count the terms of each
document and add them up by language and source, which leaves few rows to shuffle however frequent a term is.

A term's share in a source is compared with its share in another source or in the whole language by the
triangular discrimination ``(p - q)^2 / (p + q)``. Shares are smoothed whole numbers (parts of 10^9), so results
do not depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridescope.operators.broadcast import broadcast_if_small
from ridescope.storage import materialize

LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def count_terms(docs: DataFrame, held: int = 300_000) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``docs`` that have it.

    Reads the columns ``text``, ``lang`` and ``source``; nulls count as empty texts. A row of the result is what
    one task saw, so a term can have several: a task passes on what it has counted whenever it holds ``held``
    terms.
    """
    def count(batches):
        groups, size = defaultdict(dict), 0
        for batch in batches:
            langs, sources = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for text, group in zip(batch.column(0).cast(pa.binary()), zip(langs, sources)):
                terms = groups[group]
                before = len(terms)
                for term, n in Counter(text.as_py().translate(LETTERS).split()).items():
                    if term in terms:
                        seen = terms[term]
                        seen[0] += n
                        seen[1] += 1
                    else:
                        terms[term] = [n, 1]
                size += len(terms) - before
                if size > held:
                    yield from map(rows, groups.items())
                    groups, size = defaultdict(dict), 0
        yield from map(rows, groups.items())

    def rows(group):
        (lang, source), terms = group
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
            "term": pa.array(list(terms), pa.binary()).cast(pa.string()),
            "n": pa.array([n for n, _ in terms.values()], pa.int64()), "docs": pa.array([d for _, d in terms.values()], pa.int64())})

    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term that occurs ``n`` times among ``total`` occurrences of ``terms`` different ones."""
    # Long division, three digits at a time: whole numbers of 64 bits suffice up to 9 * 10^15 occurrences.
    rest, whole, result = n + 2, total + 2 * terms, F.lit(1)
    for unit in (1_000_000, 1000, 1):
        rest = rest * 1000
        result, rest = result + F.call_function("div", rest, whole) * unit, rest % whole
    return result


def discrimination(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How each source of each language differs from its others, and the terms that mark it.

    A language keeps the terms that at least ``min_docs`` of its documents have. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``. In part ``pair``, items are the other sources of the language, each
    with the discrimination summed over all kept terms. In part ``term``, items are the ``top`` terms most
    over-represented in the source against its language. Ranks start at 1 with the highest value; ties go to the
    item first in code points. A source without terms, or a language that keeps none, still has its pairs. Nulls
    in ``text``, ``lang`` and ``source`` count as empty, and other columns are not looked at.
    """
    # Rows arrive added up by task; one shuffle by language and term serves both sums.
    counted = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    whole = Window.partitionBy("lang", "term")
    kept = materialize(counted.select("lang", "term", "source", "n", F.sum("n").over(whole).alias("lang_n"), F.sum("docs").over(
        whole).alias("lang_docs"), F.row_number().over(whole.orderBy("source")).alias("place")).where(
        F.col("lang_docs") >= min_docs), "source-terms")

    langs = kept.where("place = 1").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms"))
    names = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = (names.join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
              .na.fill(0, ["terms", "lang_total", "total", "own_terms"])
              .withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))))
    groups = broadcast_if_small(materialize(groups, "source-sizes"))
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "absent", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    shares = materialize(shares, "source-shares")

    marks = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         discrimination(F.col("p"), F.col("q")).cast("long").alias("value"))
    return _ranked(marks).where(F.col("rank") <= top).unionByName(_ranked(_pairs(groups, shares)))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The summed discrimination of all ordered pairs of a language's sources.

    Most terms are missing in most sources, and all terms missing in both add the same. So the sum starts as if
    every term were, and each term that a source has corrects it.
    """
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "p0", "q0"))
    other = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("q0"), F.col("own_terms").alias("other_terms"))
    mine = shares.withColumnRenamed("absent", "p0")
    base = (groups.withColumnRenamed("absent", "p0").join(other, "lang").where("source <> other")
            .select("lang", "source", "other", F.coalesce(discrimination(p0, q0) * (
                F.col("terms") - F.col("own_terms") - F.col("other_terms")), F.lit(0)).alias("value")))
    one = (mine.join(other, "lang").where("source <> other")
           .select("lang", "source", "other", discrimination(p, q0).alias("value")))
    theirs = shares.select("lang", "term", F.col("source").alias("other"), F.col("absent").alias("q0"), F.col("p").alias("their_p"))
    both = (mine.join(theirs, ["lang", "term"]).where("source < other")
            .select("lang", "source", "other", (
                discrimination(p, F.col("their_p")) - discrimination(p, q0) - discrimination(p0, F.col("their_p"))
                + discrimination(p0, q0)).alias("value")))

    def summed(part: DataFrame) -> DataFrame:
        return part.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))

    def mirrored(part: DataFrame) -> DataFrame:
        return part.unionByName(part.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))

    total = summed(summed(base).unionByName(mirrored(summed(one))).unionByName(mirrored(summed(both))))
    return total.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.col("value").cast("long"))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of a folder's ``documents``."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
