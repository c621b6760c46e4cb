"""Mixing sources to target weights with hash thresholds, without sorting documents.

Every document has a fixed place between 0 and 2^60, the hash of its id. A source's mix is the documents
below a threshold, so finding the mix means finding the threshold at which the documents below it hold the
wanted number of words. That is done by histogram: sum the words by source and leading hash bits, find the
bucket in which the running sum crosses the budget, and refine only that bucket by the next bits. Five
rounds of 12 bits settle the threshold to a single hash.

A source may be repeated. Copy ``k`` of a source has its own budget, and its threshold is never above that
of copy ``k - 1``: the documents taken twice are among those taken once. Reruns, other partitionings and new
workers give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridescope.operators.broadcast import broadcast_if_small
from ridescope.storage import materialize

BITS = 60
LEVEL_BITS = 12


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def place(key: Column, seed: int = 42) -> Column:
    """A document's fixed place in the hash order, 0 to 2^60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 64 - BITS)


def source_targets(sizes: DataFrame, weights=(3, 1, 2), share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Target words of every source, from its weight and its size.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null last, take the weights in turn.
    Together they get ``share`` times all words, but none more than ``max_repeats`` times its own; what a
    source cannot use goes to the others by weight. The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    rank = (F.row_number().over(in_turn) - 1) % len(weights)
    weighted = totals.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), rank + 1).alias("weight"))

    # Fill all sources at one level per unit of weight. In order of the level at which a
    # source is full, the first one that stays below its limit fixes the level.
    limit = F.col("source_size") * float(max_repeats)
    fullness = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * share
    used = F.sum(limit).over(fullness.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (budget - F.coalesce(used, F.lit(0.0))) / open_weight)
    settled = F.max(F.when(limit / F.col("weight") > F.col("level"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.coalesce(
        F.least(limit, settled * F.col("weight")), limit).alias("target"))


def copy_thresholds(sizes: DataFrame, targets: DataFrame, max_repeats: int = 2) -> DataFrame:
    """For every source, the hash below which its documents get copy 1, copy 2, ...

    ``sizes`` has ``source``, ``size`` and ``place``. Returns ``targets`` with the column ``thresholds``, an
    array by copy.
    """
    budgets = targets.select("*", F.posexplode(F.array(*[
        F.greatest(F.lit(0.0), F.least(F.col("source_size").cast("double"),
                                       F.col("target") - F.col("source_size") * k))
        for k in range(max_repeats)])).alias("copy", "budget"))
    budgets = materialize(budgets, "mix-budgets")
    partial = (F.col("budget") > 0) & (F.col("budget") < F.col("source_size"))
    whole = budgets.where(~partial).select("source", "copy", F.when(
        F.col("budget") > 0, F.lit(1 << BITS)).otherwise(F.lit(0)).cast("long").alias("threshold"))

    # A bucket is named by its leading bits; the first one is everything.
    boundary = budgets.where(partial).select(
        F.col("source").alias("b_source"), "copy", F.col("budget").alias("left"), F.lit(0).cast("long").alias("bucket"))
    for shift in range(BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = sizes.join(broadcast_if_small(boundary), F.col("source").eqNullSafe(F.col("b_source"))
                            & (F.shiftright("place", shift + LEVEL_BITS) == F.col("bucket")))
        histogram = (inside.groupBy("b_source", "copy", "left", F.shiftright("place", shift).alias("bucket"))
                     .agg(F.sum("size").alias("words")))
        before = F.sum("words").over(Window.partitionBy("b_source", "copy").orderBy("bucket")) - F.col("words")
        crossing = (histogram.withColumn("before", before)
                    .where((F.col("before") <= F.col("left")) & (F.col("before") + F.col("words") > F.col("left"))))
        boundary = materialize(crossing.select(
            "b_source", "copy", (F.col("left") - F.col("before")).alias("left"), "bucket", "words"), "mix-boundary")
    # What is left is one document: it goes where it brings the sum nearer to the budget.
    settled = boundary.select(F.col("b_source").alias("source"), "copy", (
        F.col("bucket") + F.when(F.col("left") * 2 >= F.col("words"), 1).otherwise(0)).alias("threshold"))
    by_source = whole.unionByName(settled).groupBy(F.col("source").alias("t_source")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("copy", "threshold"))),
                    lambda x: x["threshold"]).alias("thresholds"))
    return materialize(targets.join(by_source, F.col("source").eqNullSafe(F.col("t_source"))).drop("t_source"),
                       "mix-thresholds")


def copies(place_column: Column, thresholds: Column) -> Column:
    """How many times the mix takes a document."""
    return F.size(F.filter(thresholds, lambda t: place_column < t))


def mix_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Id, source, words and hash place of every document, counted once and written down."""
    return materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"),
        place(F.col(id_col)).alias("place")), "mix-sizes")


def choose_mix(sizes: DataFrame, weights=(3, 1, 2), share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Targets and thresholds of every source in ``sizes``: see ``source_targets``."""
    targets = materialize(source_targets(sizes, weights, share, max_repeats), "mix-targets")
    return copy_thresholds(sizes, targets, max_repeats)


def _with_choice(df: DataFrame, choice: DataFrame, source: str = "source") -> DataFrame:
    """The rows of ``df`` as the column ``row``, with what ``choose_mix`` found for their source."""
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    named = choice.select(F.struct(*choice.columns).alias("choice"))
    return rows.join(broadcast_if_small(named), F.col(f"row.`{source}`").eqNullSafe(F.col("choice.source")))


def mix_documents(docs: DataFrame, weights=(3, 1, 2), share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """The mixed corpus: ``docs`` with each document as often as the mix takes it.

    The columns of ``docs`` are kept as they are, whatever their names. A document without words is taken or left
    by its hash like any other. Rows that share an id are taken or left together, a null source is a source of its
    own, and an empty table gives an empty mix.
    """
    choice = choose_mix(mix_sizes(docs), weights, share, max_repeats)
    taken = copies(place(F.col("row.doc_id")), F.col("choice.thresholds"))
    return (_with_choice(docs, choice).select("row", F.explode(F.sequence(F.lit(0), taken)).alias("copy"))
            .where("copy > 0").select("row.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources at 150% of their words.

    Returns ``doc_id``, its words ``size``, its source's ``source_size`` and ``target``, and ``taken``: the
    words that the mix takes, repeats counted.
    """
    sizes = mix_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    mixed = _with_choice(sizes, choose_mix(sizes))
    return mixed.select(
        F.col("row.id").alias("doc_id"), "row.size", "choice.source_size", "choice.target",
        (F.col("row.size") * copies(F.col("row.place"), F.col("choice.thresholds"))).cast("long").alias("taken"))
