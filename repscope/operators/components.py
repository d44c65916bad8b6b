"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repscope.session import job_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give each node that has an edge the least node of its component: columns ``node`` and ``root``.

    Every round links each node's larger neighbours to its least neighbour, then its smaller
    ones, until nothing changes. That takes a number of rounds that grows with the logarithm
    of the longest path. A node with very many edges costs one partially aggregated minimum
    and a join that Spark can split, as the minima are written first. Each round is written to
    the shared job folder, so a lost executor costs no earlier round. Edges with a null end are
    ignored.
    """
    spark, folder = edges.sparkSession, job_dir(edges.sparkSession, "components")

    def written(pairs: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        pairs.where("node > root").distinct().write.parquet(f"{folder}/{name}")
        pairs = spark.read.parquet(f"{folder}/{name}")
        return pairs, tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    pairs, state = written(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(F.col(a).isNotNull() & F.col(b).isNotNull()), "0")
    number, before = 0, None
    while state[0] and state != before:
        number, before = number + 1, state
        both = pairs.union(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least")).write.parquet(f"{folder}/{number}-least")
        least = spark.read.parquet(f"{folder}/{number}-least")
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("pair")).select("pair.*")
        pairs, state = written(small, str(number))
    return pairs.union(pairs.select("root", "root")).distinct()
