"""Iterative graph algorithms that run to a fixed point, writing each pass to shared storage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbline.operators.joins import skew_safe_lookup
from kerbline.sources.scratch import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` in the (``node``, ``neighbour``) edge list.

    A component's ID is its smallest node ID. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each iteration merges every node into the first-ranked node in its neighbourhood.
    Two iterations in three rank by node ID, which quickly collapses stars and cliques. The third
    ranks by hash and shrinks any graph by an expected constant fraction, so n nodes take O(log n)
    iterations.
    """
    with scratch_tables(edges.sparkSession) as store:
        graph, mappings = store(_symmetrise_links(edges)), []
        while not graph.isEmpty():
            mappings.append(store(_choose_leaders(graph, len(mappings) + 1)))
            graph = store(_contract_graph(graph, mappings[-1]))
        if not mappings:
            return materialize(graph.toDF("node", "component"))

        roots = mappings.pop()
        while mappings:
            joined = skew_safe_lookup(
                mappings.pop(), roots.toDF("leader", "root"), ["leader"], "left"
            )
            roots = store(joined.selectExpr("node", "coalesce(root, leader) AS leader"))
        labels = store(roots.groupBy("leader").agg(F.min("node").alias("component")))
        return materialize(
            skew_safe_lookup(roots, labels, ["leader"]).select("node", "component")
        )


def _symmetrise_links(edges: DataFrame) -> DataFrame:
    pairs = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    return edges.selectExpr(pairs).distinct()


def _choose_leaders(graph: DataFrame, iteration: int) -> DataFrame:
    """Map each node to its ``leader``, the first-ranked of the node and its neighbours.

    Materialize the result before joining it: Spark only splits a high-degree node's skewed
    partition when both sides of the join come directly from a shuffle.
    """
    rank = f"xxhash64({iteration}, {{}})" if iteration % 3 == 0 else "{}"
    min_neighbour = expr(f"min_by(neighbour, {rank.format('neighbour')}) AS first")
    leader = (
        f"IF({rank.format('first')} < {rank.format('node')}, first, node) AS leader"
    )
    return graph.groupBy("node").agg(min_neighbour).selectExpr("node", leader)


def _contract_graph(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        graph.join(leaders, "node")
        .join(leaders.toDF("neighbour", "neighbour_leader"), "neighbour")
        .filter("leader <> neighbour_leader")
        .selectExpr("leader AS node", "neighbour_leader AS neighbour")
        .distinct()
    )


def shortest_paths(lines: DataFrame, source: int) -> DataFrame:
    """Return the minimum ``cost`` from ``source`` to each reachable ``node``.

    Ties are broken by fewest ``links``. The graph is given as directed lines: each row holds a
    ``node``, its 1-based position (``place``) on a ``line``, and the cumulative integer cost along
    that line (``from_start``). As in RAPTOR (Delling, Pajor and Werneck, 2012), each iteration
    scans every line with a running minimum, so the number of iterations depends on the transfers
    in a shortest path rather than its edge count.
    """
    spark = lines.sparkSession
    source_df = spark.range(1, numPartitions=1).selectExpr(
        f"{source}L AS node", "struct(0L AS cost, 0 AS links) AS best"
    )
    line_window = Window.partitionBy("line").orderBy("place")
    boarding_cost = expr(
        "min(IF(best IS NULL, NULL,"
        " struct(best.cost - from_start AS cost, best.links - place AS links)))"
    )
    arrival_cost = (
        "struct(boarded.cost + from_start AS cost, boarded.links + place AS links)"
    )

    with scratch_tables(spark) as store:
        lines, distances = store(lines), source_df
        while True:
            distances = store(
                lines.join(distances.select("node", "best"), "node", "left")
                .withColumn("boarded", boarding_cost.over(line_window))
                .filter("boarded IS NOT NULL")
                .groupBy("node")
                .agg(
                    F.min("best").alias("before"), expr(f"min({arrival_cost}) AS best")
                )
            )
            if distances.filter("NOT best <=> before").isEmpty():
                break
        destinations = distances.filter(f"node <> {source}L").select("node", "best")
        return materialize(destinations.union(source_df).select("node", "best.*"))
