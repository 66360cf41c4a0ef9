"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage: write the rows to the session's checkpoint folder, which all executors share."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            import tempfile

            folder = tempfile.mkdtemp(prefix="checkpoints-")  # a local session: driver and tasks share this machine
        context.setCheckpointDir(folder)
    return df.checkpoint()


def _mark(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    links has the columns a and b. Returns node and component, one row for each
    node that has a link to another. Every round hangs each node's larger, then
    its smaller neighbours under its smallest one, so that stars remain; the
    number of rounds grows with the logarithm of the longest path.
    """
    stars = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = _mark(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("x"))
        stars = saved(small.select("x.*").toDF("a", "b").where("a <> b").distinct())
        before, mark = mark, _mark(stars)
        if mark == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
