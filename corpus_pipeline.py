"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, source_dir)``, where ``docs`` has the columns
of the documents table, and returns what the next stage works on.  ``run``
writes each result to the shared checkpoint folder and reads it back, so a
stage that fails is the only one to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_contamination
from strata.llm.mixing import mix_sources
from strata.llm.near_copies import near_copies
from strata.llm.personal_data import redact
from strata.llm.resampling import resample
from strata.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that are like those labelled good and not toxic."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    drawn = resample(docs, labels.selectExpr("doc_id", "quality = 1 AND toxic = 0 AS target"))
    return drawn.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, once."""
    first = near_copies(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a share of a benchmark item's words in place."""
    found = find_contamination(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add to each document how often the mix takes it, as ``copies``.

    Rows with the same id become one, taken as often as they were together.
    """
    mix = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.sum("copies").alias("copies"))
    return docs.drop("copies").dropDuplicates(["doc_id"]).join(mix, F.col("doc_id").eqNullSafe(F.col("id"))).drop("id")


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), "corpus")
    return docs
