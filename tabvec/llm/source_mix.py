"""Mixing sources to target weights by Pareto order sampling, with DataFrame functions only.

A source whose target exceeds its size repeats every document a whole number of times; the
rest of the target is a sample. Each document draws its odds u / (1 - u) from a hash of its id
and divides them by its inclusion odds; the lowest ratios enter until the words of the source
reach its target. Where that order is cut is found from per-source histograms, so no source is
ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tabvec.operators.materialize import materialize

WORD = r"[^\x20\x09-\x0D]+"
BINS = 1 << 14


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source: ``budget`` times all sizes, shared by weight.

    Weights repeat over the sources in code point order, null last. No target exceeds ``most``
    times its source's size; the excess is shared by weight among the others.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    every = W.orderBy("level", F.col("source").asc_nulls_last())
    return (
        sizes.withColumn("n", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", cycle[(F.col("n") - 1) % len(weights)])
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(W.partitionBy()) * F.lit(float(budget)))
        .withColumn("full", F.coalesce(F.sum("most").over(every.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("rest", F.sum("weight").over(every.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("water", F.max((F.col("total") - F.col("full")) / F.col("rest")).over(W.partitionBy()))
        .select("source", "source_size", F.least("most", F.col("water") * F.col("weight")).alias("target"))
    )


def enter_in_order(rows: DataFrame) -> DataFrame:
    """Let rows of each source enter by ascending ``place`` (0 to 1) while they fit into ``room``.

    Adds one copy to those that enter. The words before each of BINS ranges of places come from
    a histogram; only the range in which a source's room runs out is put in order.
    """
    waiting = (F.col("copies") == F.col("whole")) & (F.col("size") > 0) & (F.col("size") <= F.col("room"))
    rows = rows.withColumn("bin", F.when(waiting, F.floor(F.col("place") * BINS)))
    until = W.partitionBy("source").orderBy("bin")
    cut = (
        rows.where("bin is not null").groupBy("source", "bin").agg(F.sum("size").alias("words"), F.max("room").alias("room"))
        .withColumn("upto", F.sum("words").over(until))
        .where(F.col("upto") > F.col("room"))
        .groupBy("source").agg(F.min(F.struct("bin", (F.col("upto") - F.col("words")).alias("before"))).alias("cut"))
    )
    cut = materialize(cut.select(F.col("source").alias("cut_source"), "cut.bin", "cut.before").withColumnRenamed("bin", "cut_bin"), "mix-cut")
    rows = rows.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    at_cut = F.col("bin") == F.col("cut_bin")
    order = W.partitionBy("source").orderBy("place", "id", "size").rowsBetween(W.unboundedPreceding, 0)
    last = rows.where(at_cut).withColumn("enters", F.col("before") + F.sum("size").over(order) <= F.col("room"))
    rest = rows.where(~F.coalesce(at_cut, F.lit(False))).withColumn(
        "enters", F.col("bin").isNotNull() & (F.col("cut_bin").isNull() | (F.col("bin") < F.col("cut_bin"))))
    return rest.unionByName(last).withColumn("copies", F.col("copies") + F.col("enters").cast("long")).drop(
        "bin", "cut_source", "cut_bin", "before", "enters")


def left_over(rows: DataFrame) -> DataFrame:
    """Set ``room`` to the words that each source still lacks."""
    taken = materialize(rows.groupBy(F.col("source").alias("of")).agg(F.sum(F.col("copies") * F.col("size")).alias("words")), "mix-taken")
    return rows.join(taken, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "room", F.col("target") - F.col("words")).drop("of", "words")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, most: float = 2.0, seed: int = 0, passes: int = 3,
) -> DataFrame:
    """How many copies of each document a mix of ``budget`` times the corpus takes.

    Returns ``id, source, size, source_size, target, copies``, sizes in words. The draw depends
    on id and seed alone, so reruns agree. Sampling passes after the first fill what a source
    still lacks with documents small enough to fit. Null texts and texts without words have
    size 0 and enter with their source's certain copies only; a null source is a source of its
    own; repeated rows are drawn alike; extra columns are ignored.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 12) + F.lit(0.5)) / F.lit(2.0**52)
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), u.alias("u"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, most)
    targets = materialize(targets.withColumnRenamed("source", "of"), "mix-targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    inclusion = F.greatest(F.least(F.col("share") - F.col("whole"), F.lit(1 - 1e-9)), F.lit(1e-9))
    odds = F.col("u") / (1 - F.col("u")) * (1 - inclusion) / inclusion
    rows = (
        rows.join(targets, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("share", share)
        .withColumn("whole", F.least(F.floor("share"), F.lit(int(most))))
        .withColumn("place", odds / (1 + odds))
        .withColumn("copies", F.col("whole"))
        .withColumn("room", F.col("target") - F.col("whole") * F.col("source_size"))
        .select("id", "source", "size", "source_size", "target", "whole", "place", "copies", "room")
    )
    # a source that already repeats every document as often as allowed has no room left
    rows = rows.withColumn("room", F.when(F.col("whole") < int(most), F.col("room")).otherwise(F.lit(0.0)))
    for k in range(passes):
        if k:
            rows = left_over(rows)
        rows = materialize(enter_in_order(rows), "mix-pass")
    return rows.select("id", "source", "size", "source_size", "target", "copies")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix of one and a half times the corpus, sources weighing 3, 1 and 2 in turn."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
