"""followrank: link analysis of large follower graphs on Spark.

The library turns raw edge-list text (``<follower> <followed>`` per line) or any
table with two id columns into a deduplicated follower graph, repairs nodes that
follow nobody with backlinks, ranks nodes with an unnormalised PageRank that stops
at a threshold or a round cap, and compares the top nodes with and without the
repair.  It also keeps the graph current from a stream of follow and unfollow
events.

Every operator is a function from DataFrames to DataFrames built from Spark's own
joins, aggregations and windows; the only hand-written control flow is the
ranking loop, which sends one small statistics row per graph to the driver per
round.
"""

from followrank.settings import RankSettings, SkewPolicy

__all__ = ["RankSettings", "SkewPolicy"]
