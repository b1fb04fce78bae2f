"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvec.operators.materialize import materialize


def components(links: DataFrame) -> DataFrame:
    """Label every node that can reach a smaller one with the smallest: ``(node, component)``.

    ``links`` has columns ``a`` and ``b``. Every round points larger neighbours, then smaller
    ones, at the smallest neighbour; the number of rounds grows with the logarithm of the
    longest path. Each round is written to the shared folder, which also cuts the lineage.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        uneven = both.groupBy("a").agg(F.count_if(F.expr("b < a")).alias("below"), F.count_if(F.expr("b > a")).alias("above")).where("below > 1 or below > 0 and above > 0")
        if uneven.isEmpty():  # every node is a centre or hangs on one
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        small = small.select("a", F.col("low").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = materialize(small.where("a <> b").distinct(), "links")
