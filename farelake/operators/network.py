"""The route network: reachability and cheapest fare chains between cities.

Both are iterative DataFrame joins of the current paths with the edge list,
one hop per round, until a round changes nothing. The path table has at most
one row per ordered city pair, so it is bounded by the square of the number
of cities, never by the number of offers. Each round's table is checkpointed
to the shared checkpoint folder, which keeps the plan short and lets a lost
executor's work be re-read instead of recomputed from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelake.session import shared_dir


def route_edges(offers: DataFrame) -> DataFrame:
    """Distinct directed edges departure -> arrival (both present, different)."""
    return (
        offers.where(
            F.col("departure").isNotNull()
            & F.col("arrival").isNotNull()
            & (F.col("departure") != F.col("arrival"))
        )
        .select(F.col("departure").alias("src"), F.col("arrival").alias("dst"))
        .distinct()
    )


def fare_edges(facts: DataFrame) -> DataFrame:
    """Edges weighted by the route's lowest parsed fare; routes without a fare have none."""
    return (
        facts.where(
            F.col("departure").isNotNull()
            & F.col("arrival").isNotNull()
            & (F.col("departure") != F.col("arrival"))
            & F.col("price").isNotNull()
        )
        .groupBy(F.col("departure").alias("src"), F.col("arrival").alias("dst"))
        .agg(F.min("price").alias("cost"))
    )


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def route_reachability(offers: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Every (origin, destination) reachable along routes, with the fewest legs.

    Breadth-first: round k joins only the pairs first reached in round k-1
    (the frontier) with the edges, and keeps the pairs not seen before.
    """
    edges = _cut(route_edges(offers))
    reached = _cut(edges.select(F.col("src").alias("origin"), F.col("dst").alias("destination"), F.lit(1).alias("legs")))
    frontier = reached
    legs = 1
    while max_rounds is None or legs < max_rounds:
        step = (
            frontier.join(edges, frontier["destination"] == edges["src"])
            .select("origin", F.col("dst").alias("destination"))
            .where(F.col("origin") != F.col("destination"))
            .distinct()
            .join(reached.select("origin", "destination"), ["origin", "destination"], "left_anti")
            .withColumn("legs", F.lit(legs + 1))
        )
        frontier = _cut(step)
        if frontier.isEmpty():
            break
        reached = _cut(reached.unionByName(frontier))
        legs += 1
    return reached


def cheapest_connection_paths(facts: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Smallest total fare between every connected pair, and the fewest legs at that fare.

    Bellman-Ford on (cost, legs) compared in that order: each round extends
    the pairs improved in the previous round by one edge and keeps, per pair,
    the better of the old and new values. With positive fares no path needs
    more rounds than there are cities.
    """
    edges = _cut(fare_edges(facts))
    best = _cut(
        edges.select(
            F.col("src").alias("origin"),
            F.col("dst").alias("destination"),
            F.col("cost").alias("total_cost"),
            F.lit(1).alias("legs"),
        )
    )
    changed = best
    rounds = 1
    while max_rounds is None or rounds < max_rounds:
        candidates = (
            changed.join(edges, changed["destination"] == edges["src"])
            .select(
                "origin",
                F.col("dst").alias("destination"),
                (F.col("total_cost") + F.col("cost")).alias("total_cost"),
                (F.col("legs") + 1).alias("legs"),
            )
            .where(F.col("origin") != F.col("destination"))
        )
        w = Window.partitionBy("origin", "destination").orderBy("total_cost", "legs")
        cand_best = (
            candidates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
        )
        old = best.select(
            "origin", "destination", F.col("total_cost").alias("_oc"), F.col("legs").alias("_ol")
        )
        improved = _cut(
            cand_best.join(old, ["origin", "destination"], "left")
            .where(
                F.col("_oc").isNull()
                | (F.col("total_cost") < F.col("_oc"))
                | ((F.col("total_cost") == F.col("_oc")) & (F.col("legs") < F.col("_ol")))
            )
            .drop("_oc", "_ol")
        )
        if improved.isEmpty():
            break
        best = _cut(
            best.join(improved.select("origin", "destination"), ["origin", "destination"], "left_anti").unionByName(
                improved
            )
        )
        changed = improved
        rounds += 1
    return best
