import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd_documents, no_documents, scratch_dir):
    passage = odd_documents.where("doc_id = 7").first().text
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    *filters, (_, mix), (_, last) = corpus_pipeline.STAGES
    docs, ids = odd_documents, []
    for _, stage in filters:
        docs = stage(spark, docs, scratch_dir)
        assert docs.schema.names == odd_documents.schema.names
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    everyone = {r.doc_id for r in odd_documents.collect()}
    assert everyone - ids[0] == {200, 201, 202, 203}  # texts without letters
    assert ids[0] - ids[1] >= set(range(100, 108)) and 7 in ids[1]  # exact copies of documents 0 to 7
    assert ids[1] - ids[2] == {7}
    mixed = mix(spark, docs, scratch_dir)
    assert mixed.columns == odd_documents.columns and {r.doc_id for r in mixed.collect()} <= ids[2]
    assert last(spark, mixed, scratch_dir).count() == mixed.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, scratch_dir).isEmpty()


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "x y z"), (None, "x y z")], "doc_id long, text string")
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(got.collect(), key=str) == sorted([(1, "a b c d"), (None, "x y z")], key=str)


def test_run_over_a_folder(spark, data_root):
    got = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert got.agg(F.sum("n_tokens")).first()[0] == got.agg(F.max(F.col("start") + F.col("n_tokens"))).first()[0]
