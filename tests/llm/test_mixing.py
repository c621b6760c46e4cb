import pytest
from pyspark.sql import functions as F

from ridescope.llm import mixing


def expected_targets(sizes, weights, share, repeats):
    """Share out by weight; what is above a source's limit goes to the others until nothing is."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > repeats * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        for s in full:
            target[s] = repeats * sizes[s]
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_targets_limit_and_share_out(spark):
    sizes = {"a": 10, "b": 1000, "c": 50, "ä": 400, None: 300, "zero": 0}
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(expected_targets(sizes, (3, 1, 2), 1.5, 2))


def test_mix_comes_near_every_target_and_is_repeatable(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None)
                                    .otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    choice = mixing.choose_mix(mixing.mix_sizes(docs))
    target = {r.source: r.target for r in choice.collect()}
    mixed = mixing.mix_documents(docs)
    taken = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(mixing.count_words(F.col("text"))).alias("words")).collect()}
    assert taken.keys() == target.keys()
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)  # half of the largest document
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert sorted(mixing.mix_documents(docs.repartition(7)).collect(), key=str) == sorted(mixed.collect(), key=str)


def test_columns_of_any_name_stay_as_they_are(odd_documents):
    docs = odd_documents.selectExpr("*", "7 as _copy", "8 as _choice", "9 as copy", "10 as choice", "11 as row", "12 as thresholds")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.select(docs.columns[-6:]).distinct().collect() == [(7, 8, 9, 10, 11, 12)]


def test_odd_and_no_documents(odd_documents, no_documents):
    mixed = mixing.mix_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert mixed.select("copies", "place").subtract(odd_documents.select("copies", "place")).isEmpty()
    assert mixing.mix_documents(no_documents).isEmpty()


def test_thresholds_need_no_python(odd_documents):
    plan = mixing.mix_documents(odd_documents)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
