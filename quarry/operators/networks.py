"""Weights of the places in a network, from the flow between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import run_folder

#: So many steps are planned at once, and their result is then written.
STEPS = 4


def walk_shares(edges: DataFrame, places: DataFrame, follow: float = 0.85, error: float = 1e-4) -> DataFrame:
    """The share of steps that an endless random walk spends in each place: place, share.

    ``edges`` (origin, destination, weight) holds each pair once, ``places`` each place once.  A step
    follows an edge out of the present place with probability ``follow``, chosen by weight, else it
    leads to any place alike; so does every step from a place without edges out.

    Up to a constant factor the shares are the sums of the chances to arrive by 0, 1, 2, ... edges in
    a row after a jump, which takes care of the places without edges out.  What the sums still
    lack is at most follow / (1 - follow) times the last term; the sums go on until that is below
    ``error`` of every place's sum, which is never less than 1.
    """
    spark = edges.sparkSession
    out = edges.groupBy("origin").agg(F.sum("weight").alias("total"))
    chances = edges.join(out, "origin").select("origin", "destination", (F.col("weight") / F.col("total") * follow).alias("chance"))
    folder = run_folder(spark, "network")
    chances.write.parquet(f"{folder}/chances")
    chances = spark.read.parquet(f"{folder}/chances")
    now, runs = places.select("place", F.lit(1.0).alias("term"), F.lit(1.0).alias("total")), 0
    while True:
        for _ in range(STEPS):
            came = chances.join(now, F.col("origin") == F.col("place")).groupBy(F.col("destination").alias("to")).agg(
                F.sum(F.col("chance") * F.col("term")).alias("came")
            )
            term = F.coalesce("came", F.lit(0.0))
            now = now.join(came, F.col("place") == F.col("to"), "left").select("place", term.alias("term"), (F.col("total") + term).alias("total"))
        runs += 1
        now.write.parquet(f"{folder}/run={runs}")
        now = spark.read.parquet(f"{folder}/run={runs}")
        last, everything = now.agg(F.sum("term"), F.sum("total")).first()
        if not last or last * follow / (1 - follow) <= error:
            return now.select("place", (F.col("total") / F.lit(everything)).alias("share"))
