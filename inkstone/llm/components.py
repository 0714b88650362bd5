"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.llm.corpus import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for each node in ``links`` (a, b).

    In each round, every node joins the neighbour with the smallest random
    number, and links are carried over to what nodes have joined. A constant
    share of the nodes goes in a round, so long chains take few rounds too.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct())
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        number = lambda c: F.struct(F.xxhash64(c, F.lit(len(rounds))), F.col(c).alias("to"))
        both = links.union(links.select("b", "a"))
        choice = both.groupBy("a").agg(F.min(number("b")).alias("nearest"))
        choice = stored(choice.select("a", F.least(F.col("nearest"), number("a"))["to"].alias("to")))
        first = links.join(choice, "a").select(F.col("to").alias("from"), F.col("b").alias("a"))
        links = first.join(choice, "a").select(F.col("from").alias("a"), F.col("to").alias("b"))
        links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        rounds.append(choice)
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    joined = rounds[0].select(F.col("a").alias("node"), F.col("to").alias("root"))
    for choice in rounds[1:]:
        joined = joined.join(choice, joined["root"] == choice["a"], "left").select("node", F.coalesce("to", "root").alias("root"))
    joined = stored(joined)
    smallest = joined.groupBy("root").agg(F.min("node").alias("component"))
    return joined.join(smallest, "root").select("node", "component")
