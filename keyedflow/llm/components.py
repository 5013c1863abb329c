"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id can reach.

    ``links`` has columns ``a`` and ``b``.  Links are replaced by links to
    smaller neighbours until every id is linked to its smallest one; the
    number of steps grows with the logarithm of a component's size.  Each step
    aggregates to one minimum per id before it joins, so an id with very many
    links is never gathered in one task.
    """
    edges = (links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to"))
             .filter("id != to").distinct())
    edges, before = kept(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select("id", F.col("to").alias("component"))
        before = now
        # each id hands its smallest neighbour to the larger ones ...
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.first("id")).alias("least"))
        edges = both.join(least, "id").filter("to > id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        # ... then to the smaller ones and itself
        least = edges.groupBy("id").agg(F.min("to").alias("least"))
        lower = edges.join(least, "id").filter("to != least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        edges = kept(lower.union(least).distinct(), "links")
