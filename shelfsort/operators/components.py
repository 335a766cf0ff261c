"""Connected components of a graph of links, as DataFrame joins and aggregates."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.session import new_run_folder


def stored_step(frame: DataFrame, folder: str) -> DataFrame:
    """Write a step's result to the shared folder and read it back, which cuts its lineage."""
    frame.write.mode("overwrite").parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def release_finished_steps(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are written.

    It does so once the objects that stand for them are collected, which may otherwise take
    until long after the job."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def connected_components(links: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    Nodes may have any type that sorts.  Links have no direction; nulls, loops and repeated
    links are allowed and add nothing.  No links give no rows.

    Each round ties every node's larger neighbours to the smallest one around it, then every
    node's smaller neighbours likewise, until nothing changes: a logarithmic number of rounds
    as a rule.  Only minima are gathered per node, so a node with very many links needs no more
    memory than any other; the joins of its links can be split by adaptive execution."""
    spark, folder = links.sparkSession, new_run_folder(links.sparkSession, "components")
    a, b = F.col(left), F.col(right)
    edges = stored_step(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                    f"{folder}/0")
    before, step = None, 0
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        tied = edges.join(lowest, "u")
        edges = tied.select("u", F.col("m").alias("v")).union(
            tied.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct()
        step += 1
        edges = stored_step(edges, f"{folder}/{step}")
        remove_step(spark, folder, str(step - 1))
        del both, lowest, tied
        release_finished_steps(spark)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def remove_step(spark: SparkSession, folder: str, *names: str) -> None:
    """Remove tables that the running job wrote under its own new ``folder`` and has finished with."""
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
