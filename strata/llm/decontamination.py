"""Benchmark decontamination as a prefix-filtered join of word windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import alnum_words
from strata.session import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: A document is contaminated if at least one in so many of its words is hit.
MAX_CLEAN_SHARE = 20


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find documents that hold windows of benchmark items word for word.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  A window is 13 consecutive words of an item, or all words of a
    shorter one.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of a window), ``items`` (ids of items with occurring windows, as
    sorted strings) and ``contaminated``, one row for each row.

    A text can only hold a window if it holds the window's rarest 3-word
    shingle, so only that one is joined with the places where shingles stand; its
    position gives the one place where the window can start, which must lie
    inside the text.  The words there are
    then compared.  Spark broadcasts the benchmark's side of a join where it is
    small enough, and shuffles both sides otherwise.

    NULL texts and items without words match nothing; hits of an item without
    an id count, but add no id.  Rows with equal ids share one list of items.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("string"), alnum_words("text").alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0)))
    owned = materialize(
        items.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s + 1, WINDOW_WORDS))).alias("window"))
        .select(F.xxhash64("window").alias("window_id"), "item_id", "window").distinct(), "windows")
    windows = owned.select("window_id", "window").distinct()
    sizes = [r[0] for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE_WORDS))).distinct().collect()]  # 1, 2 and 3 at most

    worded = docs.select("doc_id", alnum_words("text").alias("words"))
    shingles = materialize(
        windows.select("window_id", F.size("window").alias("length"), F.explode(_shingles(F.col("window"), sizes)).alias("s"))
        .select("window_id", "length", F.col("s.pos").alias("at"), F.col("s.key").alias("key")), "shingles")
    # One pass over the texts finds where any of the benchmark's shingles stand.
    found = materialize(
        worded.select("doc_id", F.size("words").alias("n"), F.explode(_shingles(F.col("words"), sizes)).alias("s"))
        .select("doc_id", "n", F.col("s.pos").alias("pos"), F.col("s.key").alias("key"))
        .join(materialize(shingles.select("key").distinct(), "keys"), "key"), "places")
    starts = F.col("pos") - F.col("at")
    candidates = (
        found.join(_rarest_shingles(shingles, found), "key")
        .where((starts >= 0) & (starts + F.col("length") <= F.col("n")))
        .select("doc_id", "window_id", starts.alias("start")).distinct())
    by_doc = (candidates.join(windows, "window_id").groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "window_id", "window")).alias("places")))

    # The texts are split again here rather than sent along with every shingle.
    places = F.filter("places", lambda p: F.slice("words", p.start + 1, F.size(p.window)) == p.window)
    hit_words = F.array_distinct(F.flatten(F.transform("found", lambda p: F.sequence(p.start, p.start + F.size(p.window) - 1))))
    judged = materialize(
        docs.alias("d").join(by_doc.alias("c"), F.expr("d.doc_id <=> c.doc_id"), "left")
        .select("d.doc_id", alnum_words("d.text").alias("words"), "places").withColumn("found", F.coalesce(places, F.array()))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), F.size(hit_words).cast("long").alias("n_hit"),
                F.array_distinct(F.transform("found", lambda p: p.window_id)).alias("window_ids")), "judged")
    named = (judged.select("doc_id", F.explode("window_ids").alias("window_id")).distinct()
             .join(owned.select("window_id", "item_id"), "window_id")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (judged.alias("j").join(named.alias("i"), F.expr("j.doc_id <=> i.doc_id"), "left")
            .select("j.doc_id", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((F.col("n_hit") > 0) & (MAX_CLEAN_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def _shingles(words: Column, sizes: list[int]) -> Column:
    """Position and hash of every run of each size of words."""
    def of_size(k: int) -> Column:
        hashed = lambda i: F.struct(i.alias("pos"), F.xxhash64(F.lit(k), *(F.get(words, i + j) for j in range(k))).alias("key"))
        return F.when(F.size(words) >= k, F.transform(F.sequence(F.lit(0), F.size(words) - k), hashed)).otherwise(
            F.array().cast("array<struct<pos:int,key:bigint>>"))

    return F.concat(*map(of_size, sizes)) if sizes else F.array().cast("array<struct<pos:int,key:bigint>>")


def _rarest_shingles(shingles: DataFrame, found: DataFrame) -> DataFrame:
    """The shingle of each window that the documents hold least often."""
    ranked = shingles.join(found.groupBy("key").count(), "key", "left").groupBy("window_id", "length").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "key", "at")).alias("rarest"))
    return materialize(ranked.select("window_id", "length", "rarest.key", "rarest.at"), "prefixes")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document of a folder stands in the benchmark's items."""
    found = find_contamination(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
