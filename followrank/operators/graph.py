"""Set and degree operators over a follower graph held as an edge list.

An edge ``(src, dst)`` says that ``src`` follows ``dst``; rank flows from src to
dst.  Unless a function says otherwise it expects distinct edges (see
``distinct_edges``).  ``keys`` names extra columns that identify one of several
graphs held in the same frame (for example one graph per day); every grouping
and join then runs per graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followrank.operators.skew import hot_keys, split_semi_join, threshold_column
from followrank.session import checkpointed, shuffle_partitions, stored
from followrank.settings import SkewPolicy

Keys = Sequence[str]


def distinct_edges(edges: DataFrame, keys: Keys = ()) -> DataFrame:
    """Each edge once, whatever its multiplicity (partial dedup on the map side)."""
    return edges.select(*keys, "src", "dst").distinct()


def reverse_edges(edges: DataFrame, keys: Keys = ()) -> DataFrame:
    """Every edge with its ends swapped."""
    return edges.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst"))


def follower_nodes(edges: DataFrame, keys: Keys = ()) -> DataFrame:
    """Nodes that follow at least one node."""
    return edges.select(*keys, F.col("src").alias("node")).distinct()


def followed_nodes(edges: DataFrame, keys: Keys = ()) -> DataFrame:
    """Nodes that at least one node follows."""
    return edges.select(*keys, F.col("dst").alias("node")).distinct()


def vertices(edges: DataFrame, keys: Keys = ()) -> DataFrame:
    """Every id at either end of an edge, from one scan."""
    return edges.select(*keys, F.explode(F.array("src", "dst")).alias("node")).distinct()


def sinks(edges: DataFrame, keys: Keys = ()) -> DataFrame:
    """Nodes that are followed but follow nobody; a self-loop is an out-edge."""
    return followed_nodes(edges, keys).join(follower_nodes(edges, keys), [*keys, "node"], "left_anti")


def unfollowed_nodes(edges: DataFrame, keys: Keys = ()) -> DataFrame:
    """Nodes that follow others but that nobody follows; a self-loop counts as followed."""
    return follower_nodes(edges, keys).join(followed_nodes(edges, keys), [*keys, "node"], "left_anti")


def self_loops(edges: DataFrame, keys: Keys = ()) -> DataFrame:
    """Nodes that follow themselves (one row each for distinct edges)."""
    return edges.where(F.col("src") == F.col("dst")).select(*keys, F.col("src").alias("node"))


def node_degrees(edges: DataFrame, keys: Keys = ()) -> DataFrame:
    """``node, out_degree, in_degree`` of every node, zeros included, in one aggregation.

    Each edge counts once for each end; partial aggregation on the map side
    folds a heavily followed node's rows before the shuffle.
    """
    ends = edges.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e"),
    )
    return ends.groupBy(*keys, F.col("e.node").alias("node")).agg(
        F.sum("e.o").cast("long").alias("out_degree"), F.sum("e.i").cast("long").alias("in_degree")
    )


def in_degrees(edges: DataFrame, keys: Keys = ()) -> DataFrame:
    """Follower count of every followed node."""
    return edges.groupBy(*keys, F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame, keys: Keys = ()) -> DataFrame:
    """Out-degree of every node with an out-edge."""
    return edges.groupBy(*keys, F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))


def _edge_total(degrees: DataFrame) -> DataFrame:
    return degrees.agg(F.sum("out_degree").alias("n"))


def stored_degrees(edges: DataFrame, keys: Keys = (), policy: SkewPolicy = SkewPolicy()) -> tuple[DataFrame, int]:
    """``node_degrees`` computed once and checkpointed, with the hot-key threshold.

    The degree table is node-sized; storing it keeps a plan that uses it for
    sinks, hot keys and out-degrees from aggregating the edges once per use.
    """
    deg = checkpointed(node_degrees(edges, keys))
    n_edges = int(deg.agg(F.sum("out_degree")).first()[0] or 0)
    return deg, policy.threshold(n_edges)


def backlinks(
    edges: DataFrame,
    keys: Keys = (),
    policy: SkewPolicy = SkewPolicy(),
    degrees: DataFrame | None = None,
    threshold: int | None = None,
) -> DataFrame:
    """For each edge ``u -> s`` into a sink ``s``, the backlink ``s -> u``.

    The join of edges with sinks is on ``dst``; a heavily followed sink would put
    all its in-edges on one task, so such sinks are matched by broadcast (see
    ``followrank.operators.skew``).  ``degrees`` (from ``node_degrees``) and the
    hot-key ``threshold`` may be passed in when the caller already has them.
    """
    if degrees is None:
        degrees, threshold = stored_degrees(edges, keys, policy)
    deg = degrees
    if threshold is None:
        threshold = threshold_column(_edge_total(deg), policy)
    hot = hot_keys(deg, [*keys, "node"], "in_degree", threshold)
    sink_nodes = deg.where(F.col("out_degree") == 0).select(*keys, "node")
    into = edges.select(*keys, F.col("dst").alias("node"), F.col("src").alias("follower"))
    matched = split_semi_join(into, sink_nodes, [*keys, "node"], hot)
    return matched.select(*keys, F.col("node").alias("src"), F.col("follower").alias("dst"))


def add_backlinks(
    edges: DataFrame,
    keys: Keys = (),
    policy: SkewPolicy = SkewPolicy(),
    degrees: DataFrame | None = None,
    threshold: int | None = None,
) -> DataFrame:
    """The sink-repaired graph: the edges plus all backlinks (the two are disjoint)."""
    return edges.select(*keys, "src", "dst").unionByName(backlinks(edges, keys, policy, degrees, threshold))


def graph_nodes(edges: DataFrame, repair: int = -1) -> DataFrame:
    """``node, n_in, n_out, sink_in`` of the nodes of several graphs in one edge list.

    The bits of ``graphs`` tell to which graphs an edge belongs, those of ``sink_in`` in which
    of the graphs to ``repair`` (bits too) the node is a sink.  ``n_in`` and ``n_out`` count rows.
    """
    none = F.lit(0).cast("long")
    ends = F.array(
        F.struct(F.col("src").alias("node"), F.lit(0).alias("i"), F.lit(1).alias("o"), none.alias("followed"), F.col("graphs").alias("follows")),
        F.struct(F.col("dst").alias("node"), F.lit(1).alias("i"), F.lit(0).alias("o"), F.col("graphs").alias("followed"), none.alias("follows")),
    )
    found = edges.select(F.inline(ends)).groupBy("node").agg(
        F.sum("i").alias("n_in"), F.sum("o").alias("n_out"), F.bit_or("followed").alias("followed"), F.bit_or("follows").alias("follows")
    )
    sink_in = F.col("followed").bitwiseAND(F.bitwise_not("follows")).bitwiseAND(F.lit(repair).cast("long"))
    return found.select("node", "n_in", "n_out", sink_in.alias("sink_in"))


def graph_backlinks(edges: DataFrame, nodes: DataFrame, policy: SkewPolicy = SkewPolicy()) -> DataFrame:
    """``src, dst, graphs``: the backlinks of the sinks in ``nodes`` (from ``graph_nodes``), each in the graphs that need it."""
    sizes = nodes.agg(F.sum("n_in").alias("n"), F.max(F.when(F.col("sink_in") != 0, F.col("n_in"))).alias("most")).first()
    threshold = policy.threshold(sizes.n or 0)
    busy = nodes.where((F.col("sink_in") != 0) & (F.col("n_in") >= threshold)).select("node") if (sizes.most or 0) >= threshold else None
    into = at_end(edges, "dst", nodes.where("sink_in != 0").select("node", "sink_in"), busy)
    needed = F.col("graphs").bitwiseAND(F.col("sink_in"))
    return into.select(F.col("dst").alias("src"), F.col("src").alias("dst"), needed.alias("graphs")).where("graphs != 0")


def repaired_out_degrees(
    edges: DataFrame | None = None,
    keys: Keys = (),
    backlinks_on: bool = True,
    degrees: DataFrame | None = None,
) -> DataFrame:
    """Out-degree of each node in the graph ranked, from the degrees of ``edges`` alone.

    With backlinks, a sink gains one out-edge per follower, so its out-degree in
    the repaired graph is its in-degree; no aggregation over the repaired graph
    is needed.
    """
    deg = node_degrees(edges, keys) if degrees is None else degrees
    out = F.col("out_degree")
    if backlinks_on:
        out = F.when(out > 0, out).otherwise(F.col("in_degree"))
    return deg.select(*keys, "node", out.alias("out_degree")).where(F.col("out_degree") > 0)


def join_on_source(
    graph_edges: DataFrame,
    per_source: DataFrame,
    out: DataFrame,
    keys: Keys = (),
    policy: SkewPolicy = SkewPolicy(),
    threshold: int | None = None,
) -> DataFrame:
    """Attaches the columns of ``per_source`` (keyed by ``src``) to every edge from that source.

    ``out`` gives each node's out-degree in ``graph_edges``; sources at or above
    the policy's threshold are matched by broadcast, so a node that links to a
    large share of the graph does not land on one task.
    """
    if threshold is None:
        threshold = threshold_column(out.agg(F.sum("out_degree").alias("n")), policy)
    hot = hot_keys(out, [*keys, "node"], "out_degree", threshold)
    hot_src = hot.withColumnRenamed("node", "src")
    return split_semi_join(graph_edges, per_source, [*keys, "src"], hot_src, how="inner")


def transition_weights(edges: DataFrame, keys: Keys = (), policy: SkewPolicy = SkewPolicy()) -> DataFrame:
    """Each edge of the repaired graph with ``weight = 1 / out_degree(src)``."""
    deg, threshold = stored_degrees(edges, keys, policy)
    out = repaired_out_degrees(keys=keys, backlinks_on=True, degrees=deg)
    weights = out.select(*keys, F.col("node").alias("src"), (F.lit(1.0) / F.col("out_degree")).alias("weight"))
    g = add_backlinks(edges, keys, policy, deg, threshold)
    return join_on_source(g, weights, out, keys, policy, threshold).select(*keys, "src", "dst", "weight")


def graph_stats(edges: DataFrame) -> DataFrame:
    """One row: ``n_nodes``, ``n_edges`` and ``n_backlinks`` the repair would add.

    A backlink is added per edge into a sink, so ``n_backlinks`` is the summed
    in-degree of the sinks: all three counts come from one aggregation over the
    per-node degrees, with no join.
    """
    deg = node_degrees(edges)
    return deg.agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("long").alias("n_edges"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("in_degree"))), F.lit(0))
        .cast("long")
        .alias("n_backlinks"),
    )


def sink_backlink_counts(edges: DataFrame) -> DataFrame:
    """Each sink with the number of backlinks the repair adds for it (its followers)."""
    deg = node_degrees(edges)
    return deg.where(F.col("out_degree") == 0).select("node", F.col("in_degree").alias("n_backlinks"))


def degree_distribution(edges: DataFrame) -> DataFrame:
    """``direction, degree, n_nodes``: histogram of out- and in-degrees, zeros included."""
    deg = node_degrees(edges)
    stacked = deg.select(
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
                F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
            )
        ).alias("d")
    )
    return stacked.groupBy(F.col("d.direction").alias("direction"), F.col("d.degree").alias("degree")).agg(
        F.count(F.lit(1)).alias("n_nodes")
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` that follow each other.

    The join is on the whole pair, so no single node concentrates rows.
    """
    forward = edges.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    backward = edges.where(F.col("dst") < F.col("src")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return forward.join(backward, ["a", "b"], "left_semi")


def reciprocity_by_node(edges: DataFrame) -> DataFrame:
    """Per follower: ``out_degree``, ``mutual`` follows returned, and their share."""
    returned = edges.where(F.col("src") != F.col("dst")).select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("back")
    )
    marked = edges.join(returned, ["src", "dst"], "left")
    return (
        marked.groupBy(F.col("src").alias("node"))
        .agg(F.count(F.lit(1)).alias("out_degree"), F.count("back").alias("mutual"))
        .withColumn("reciprocity", F.col("mutual") / F.col("out_degree"))
    )


def nodes_without_account(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Graph nodes with no account row."""
    ids = accounts.select(F.col("account_id").alias("node")).where(F.col("node").isNotNull())
    return vertices(edges).join(ids, "node", "left_anti")


def clustering_coefficients(edges: DataFrame, policy: SkewPolicy = SkewPolicy()) -> DataFrame:
    """``node, n_neighbours, n_triangles, coefficient``, whatever the direction of the edges.

    Every link points from its end with fewer neighbours to the other one.  A node
    then has at most ``sqrt(2 * links)`` links going out, however many neighbours it
    has, which bounds the pairs of links that have to be closed by a third.
    """
    ends = [F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")]
    links = checkpointed(edges.where("src != dst").select(*ends).distinct())
    near = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    near = checkpointed(near)
    hot = hot_keys(near, ["node"], "n", policy.threshold(links.count()))
    known = links
    for end in ("a", "b"):
        counts = near.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"))
        known = split_semi_join(known, counts, [end], hot.withColumnRenamed("node", end), how="inner")
    a_first = F.struct("n_a", "a") < F.struct("n_b", "b")
    pointed = known.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"), F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y"))
    open_pairs = pointed.join(pointed.withColumnRenamed("y", "z"), "x").where("y < z")
    triangles = open_pairs.join(links, (F.col("y") == F.col("a")) & (F.col("z") == F.col("b")), "left_semi")
    closed = triangles.select(F.explode(F.array("x", "y", "z")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n_triangles"))
    pairs = F.col("n_neighbours") * (F.col("n_neighbours") - 1) / 2
    found = vertices(edges).join(near.withColumnRenamed("n", "n_neighbours"), "node", "left").join(closed, "node", "left")
    return found.fillna(0, ["n_neighbours", "n_triangles"]).withColumn(
        "coefficient", F.when(F.col("n_neighbours") >= 2, F.col("n_triangles") / pairs)
    )


def busy_nodes(edges: DataFrame, policy: SkewPolicy) -> DataFrame | None:
    """Nodes with too many edges in either direction for one task; None if there are none."""
    degrees = node_degrees(edges).select("node", F.greatest("in_degree", "out_degree").alias("n"))
    busy = checkpointed(hot_keys(degrees, ["node"], "n", policy.threshold(edges.count())))
    return None if busy.isEmpty() else busy


def at_end(edges: DataFrame, end: str, values: DataFrame, busy: DataFrame | None) -> DataFrame:
    """``edges`` with the columns that ``values`` has for the node at ``end`` (``src`` or ``dst``)."""
    values = values.withColumnRenamed("node", end)
    if busy is None:
        return edges.join(values, end)
    return split_semi_join(edges, values, [end], busy.withColumnRenamed("node", end), "inner")


def edge_lists(graph: DataFrame, sources: DataFrame, *about: str) -> DataFrame:
    """``node, part, followed``: the out-edges of each node in as many lists as ``sources`` (``node, parts``) says.

    Lists hold the ``dst`` of each edge, or structs of it and the columns ``about``, if any.
    """
    split = F.broadcast(sources.where("parts > 1").select(F.col("node").alias("src"), "parts"))
    part = F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int")
    followed = F.struct("dst", *about) if about else F.col("dst")
    return graph.join(split, "src", "left").groupBy(F.col("src").alias("node"), part.alias("part")).agg(F.collect_list(followed).alias("followed"))


def passed_on(amounts: DataFrame, lists: DataFrame, *keys: str) -> DataFrame:
    """``keys..., node, amount`` for every out-edge of the nodes in ``amounts`` (``keys..., node, parts, amount``)."""
    dealt = amounts.select(*keys, "node", "amount", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return dealt.join(lists, ["node", "part"]).select(*keys, F.explode("followed").alias("node"), "amount")


def list_sources(out_degrees: DataFrame, threshold: int) -> DataFrame:
    """``node, parts, inv_out``: in how many lists the edges of a node lie, none of them much longer than ``threshold``."""
    parts = F.when(F.col("out_degree") >= threshold, F.ceil(F.col("out_degree") / threshold)).otherwise(1)
    return out_degrees.select("node", parts.cast("int").alias("parts"), (1 / F.col("out_degree")).alias("inv_out"))


def recommend_follows(
    edges: DataFrame, k: int = 10, policy: SkewPolicy = SkewPolicy(), paths_per_share: int = 4_000_000
) -> DataFrame:
    """``node, position, candidate, n_via``: up to ``k`` accounts that most of those ``node`` follows do follow.

    All edges count.  The nodes are dealt into shares.  The list of accounts that someone follows goes once
    to each share with followers of theirs, together with these followers, and only there are
    the paths of two edges written out and counted.  They are far more than the edges.
    """
    edges = stored(edges.select("src", "dst"))
    degrees = stored(node_degrees(edges))
    sizes = degrees.agg(F.sum("out_degree").alias("n"), F.sum(F.col("in_degree") * F.col("out_degree")).alias("paths")).first()
    n_shares = max(shuffle_partitions(edges.sparkSession), -(-(sizes.paths or 0) // paths_per_share))
    share = lambda node: F.pmod(F.xxhash64(node), F.lit(n_shares)).cast("int").alias("share")

    sources = list_sources(degrees.where("out_degree > 0"), policy.threshold(sizes.n or 0)).select("node", "parts")
    followers = edges.groupBy(F.col("dst").alias("node"), share("src")).agg(F.collect_list("src").alias("followers"))
    asked = followers.join(sources, "node").withColumn("via", F.lit(1))
    # Who is followed already comes without a way there, and so is told from the candidates.
    own = sources.select("node", share("node"), F.array("node").alias("followers"), "parts", F.lit(None).cast("int").alias("via"))
    dealt = asked.unionByName(own).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    told = dealt.join(edge_lists(edges, sources), ["node", "part"]).select("share", "via", "followers", "followed")

    paths = told.repartitionById(n_shares, "share").select("share", "via", "followed", F.explode("followers").alias("node"))
    paths = paths.select("share", "via", "node", F.explode("followed").alias("candidate")).where("node != candidate")
    met = paths.groupBy("share", "node", "candidate").agg(F.count("via").alias("n_via"), F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("share", "node").orderBy(F.desc("n_via"), "candidate")
    ordered = met.where("n_via = n").withColumn("position", F.row_number().over(best))
    return ordered.where(F.col("position") <= k).select("node", "position", "candidate", "n_via")
