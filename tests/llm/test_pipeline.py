"""The corpus stages keep columns of documents that are named like their own."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_columns_of_documents_survive_the_stages(spark, tmp_path):
    names = ["size", "class", "tie", "target", "bucket", "copies", "copy", "quality_score", "key", "document"]
    rows = [(k, f"The river runs past house number {k} and on to the sea. People like to walk there.", "ab"[k % 2]) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    spark.createDataFrame([(k, 1) for k in range(40)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.mix_to_weights):
        found = stage(spark, docs, str(tmp_path))
        assert found.columns[: len(docs.columns)] == docs.columns
        kept = found.collect()
        assert kept and all(r[n] == f"{n}{r.doc_id}" for r in kept for n in names)
