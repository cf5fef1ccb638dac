"""The corpus pipeline on a sample folder: each stage's decisions take effect."""

import corpus_pipeline as pipeline


def test_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.materialize(stage(spark, docs, folder), "test")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[2] < counts[1] and counts[-1] > 0
    assert docs.where("text RLIKE '[a-z]+@[a-z]+[.][a-z]+'").count() == 0
    mix = pipeline.STAGES[-1][1](spark, docs, folder)
    assert mix.columns == [*columns, "copies"] and mix.count() == counts[-1]
    assert mix.where("copies > 0 AND text IS NOT NULL").count() > 0
