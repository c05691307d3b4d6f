"""Test the distributed operators against brute-force reference implementations."""

import heapq
import itertools
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, spark_partition_id, struct

from kerbline.operators import graphs, joins, proximity, quantiles, sequences
from kerbline.session import temporary_settings
from kerbline.sources.scratch import materialize
from tests.building import at, make_df
from tests.comparing import assert_same_rows, metres_between, get_query_plan

POINT_SCHEMA = "point BIGINT, latitude DOUBLE, longitude DOUBLE"
STOP_SCHEMA = "stop_id BIGINT, stop_lat DOUBLE, stop_lon DOUBLE"


@pytest.fixture(scope="module")
def series(spark):
    """Return events with a null key, a skewed key, duplicate timestamps and long gaps."""
    rng = random.Random(3)
    minutes = [0, 20, 40, 60, 61, 120, 600, -(10**8)]
    rows = [
        (
            rng.choice([1, 1, 1, 2, None]),
            at("08:00")
            + timedelta(minutes=rng.choice(minutes) + 1440 * rng.randrange(9)),
            event_id,
            rng.randrange(-3, 9),
        )
        for event_id in range(400)
    ]
    return make_df(spark, "key INT, time TIMESTAMP_NTZ, number INT, value INT", rows)


def generate_points(
    seed: int, count: int, spread: float = 0.002
) -> list[tuple[int, float, float]]:
    """Generate (id, lat, lon) points near a town, the antimeridian, the North Pole and (0, 0)."""
    rng, points = random.Random(seed), []
    for point_id in range(count):
        lat, lon = rng.choice(
            [(47, 28.8), (-16, 180), (90, rng.uniform(0, 360)), (0, 0)]
        )
        lat = lat - rng.uniform(0, 2 * spread)
        lon = lon + rng.uniform(-spread, spread)
        points.append((point_id, lat, (lon + 180) % 360 - 180))
    return points


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def members_by_label(rows) -> set[frozenset]:
    members = defaultdict(set)
    for member, label in rows:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def test_with_previous_matches_window_lag(series):
    window = Window.partitionBy("key").orderBy("time", "number")
    assert_same_rows(
        sequences.with_previous(series, ["key"], "time", ["number"], ties=["number"]),
        series.withColumn("previous", lag(struct("number")).over(window)),
    )


def test_with_running_total_matches_window_sum(series):
    window = Window.partitionBy("key").orderBy("time", "number")
    assert_same_rows(
        sequences.with_running_total(
            series, ["key"], "time", col("value"), ties=["number"]
        ),
        series.withColumn("running_total", F.sum("value").over(window)),
    )


def test_first_per_key_sorts_nulls_last(spark):
    rows = [(1, None, 0), (1, 5, None), (1, 5, 9), (2, None, 1)]
    actual_df = sequences.first_per_key(
        make_df(spark, "k INT, a INT, b INT", rows), ["k"], ["a", "b"]
    )
    assert sorted(actual_df.collect()) == [(1, 5, 9), (2, None, 1)]


@pytest.mark.parametrize("bin_width", [1, 7, 1000])
def test_values_at_ranks_matches_sorted_group(spark, bin_width):
    rng = random.Random(4)
    value_counts = [
        (key, value, rng.randint(1, 5))
        for key, size in enumerate([1, 2, 60])
        for value in rng.sample(range(-50, 50), size)
    ]
    ranks = {"lowest": "1", "middle": "(size + 1) DIV 2", "highest": "size"}
    frequencies_df = make_df(
        spark, "key INT, value BIGINT, frequency BIGINT", value_counts
    )
    actual = quantiles.values_at_ranks(
        frequencies_df, ["key"], ranks, bin_width
    ).collect()
    assert len(actual) == 3
    for key, *stats in actual:
        values = sorted(
            value for k, value, count in value_counts if k == key for _ in range(count)
        )
        assert stats == [
            len(values),
            values[0],
            values[(len(values) - 1) // 2],
            values[-1],
        ]


@pytest.mark.parametrize("radius_m", [20, 200])
def test_join_within_matches_brute_force_pairs(spark, radius_m):
    points = generate_points(5, 400)
    stops = generate_points(6, 200)
    pairs_df = proximity.join_within(
        make_df(spark, POINT_SCHEMA, points),
        make_df(spark, STOP_SCHEMA, stops),
        radius_m,
    )
    expected = [
        (p[0], s[0])
        for p in points
        for s in stops
        if metres_between(p[1:], s[1:]) < radius_m
    ]
    assert expected
    assert sorted(pairs_df.select("point", "stop_id").collect()) == expected


def test_with_nearest_expands_radius_and_breaks_ties_by_lowest_id(spark):
    points, stops = generate_points(7, 300), generate_points(8, 12)
    stops += [(-1 - stop_id, lat, lon) for stop_id, lat, lon in stops[:4]]
    actual_df = proximity.with_nearest(
        make_df(spark, POINT_SCHEMA, points),
        ["point"],
        make_df(spark, STOP_SCHEMA, stops),
        (40, 200),
    )
    nearest = {
        p[0]: min((metres_between(p[1:], s[1:]), s[0]) for s in stops) for p in points
    }
    expected = {
        point: stop if metres < 200 else None
        for point, (metres, stop) in nearest.items()
    }
    assert dict(actual_df.select("point", "nearest.stop_id").collect()) == expected


def test_proximity_graph_matches_all_pairs_connectivity(spark):
    stops = generate_points(9, 500, spread=0.005)
    stop_nodes_df, edges_df = proximity.proximity_graph(
        make_df(spark, STOP_SCHEMA, stops), 100
    )
    node_by_stop = dict(stop_nodes_df.select("stop_id", "node").collect())
    area_by_node = {
        node: area
        for area in reference_components(node_by_stop.values(), edges_df.collect())
        for node in area
    }
    pairs = itertools.combinations(stops, 2)
    nearby_pairs = [
        (a[0], b[0]) for a, b in pairs if metres_between(a[1:], b[1:]) < 100
    ]
    areas = members_by_label(
        (stop, area_by_node[node]) for stop, node in node_by_stop.items()
    )
    assert areas == reference_components(node_by_stop, nearby_pairs)


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(10)
    edges = list(itertools.pairwise(rng.sample(range(300), 300)))
    edges += [(1000, leaf) for leaf in range(1000, 1100)]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(50)]
    actual_df = graphs.connected_components(
        make_df(spark, "node BIGINT, neighbour BIGINT", edges)
    )
    assert members_by_label(actual_df.collect()) == reference_components(
        itertools.chain(*edges), edges
    )


def test_shortest_paths_matches_dijkstra(spark):
    rng = random.Random(11)
    rows = []
    adjacency = defaultdict(list)
    for line in range(25):
        nodes = [line, *rng.sample(range(60), 4)]
        costs = [0, *itertools.accumulate(rng.randint(1, 3) for _ in range(4))]
        rows += [(line, i + 1, nodes[i], costs[i]) for i in range(5)]
        for i in range(4):
            adjacency[nodes[i]].append((nodes[i + 1], costs[i + 1] - costs[i]))

    expected, queue = {}, [(0, 0, 0)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in expected:
            expected[node] = (cost, hops)
            for neighbour, weight in adjacency[node]:
                heapq.heappush(queue, (cost + weight, hops + 1, neighbour))

    lines_df = make_df(
        spark, "line INT, place INT, node BIGINT, from_start BIGINT", rows
    )
    actual = graphs.shortest_paths(lines_df, source=0).collect()
    assert {row.node: (row.cost, row.links) for row in actual} == expected


def test_broadcast_hint_is_added_only_within_threshold(spark):
    session = spark.newSession()
    df = materialize(session.range(1000))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 4 * joins.stored_bytes(df))
    assert "strategy=broadcast" in get_query_plan(
        joins.broadcast_if_small(df, growth=4), "extended"
    )
    assert "strategy=broadcast" not in get_query_plan(
        joins.broadcast_if_small(df, growth=5), "extended"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_non_broadcast_lookup_distributes_skewed_keys(spark, no_broadcasts, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(9000).selectExpr("id", key_expr, "0 AS right_key", "0 AS salt")
    lookup_df = materialize(
        spark.range(6000).selectExpr("int(nullif(id, 0)) AS key", "-id AS value")
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual_df = joins.skew_safe_lookup(df, lookup_df, ["key"], how)
        partition_sizes = dict(
            actual_df.groupBy(spark_partition_id()).count().collect()
        )

    assert max(partition_sizes.values()) < 2000
    assert_same_rows(actual_df, joins.null_safe_join(df, lookup_df, ["key"], how))


def test_salted_lookup_preserves_join_key_equality(spark, no_broadcasts):
    key_expr = (
        "array(double(element_at(array('0.0', '-0.0', 'NaN'), int(id % 3 + 1)))) AS key"
    )
    df = spark.range(900).selectExpr("id", key_expr)
    lookup_df = materialize(spark.range(1, 3).selectExpr(key_expr, "id AS value"))
    assert joins.skew_safe_lookup(df, lookup_df, ["key"]).count() == 900
    assert joins.skew_safe_lookup(df.limit(0), lookup_df, ["key"]).count() == 0


def test_small_lookup_avoids_shuffle(spark):
    lookup_df = materialize(spark.range(10).selectExpr("id AS key", "-id AS value"))
    actual_df = joins.skew_safe_lookup(
        spark.range(100).selectExpr("id % 20 AS key"), lookup_df, ["key"]
    )
    assert (
        "hashpartitioning" not in get_query_plan(actual_df) and actual_df.count() == 50
    )


def test_sliced_window_with_row_margins_matches_full_window(series):
    events_df = series.groupBy("key", "time").agg(F.min("number").alias("number"))

    def collect_neighbours(*keys: str):
        window = Window.partitionBy(*keys).orderBy("time").rowsBetween(-2, 2)
        return collect_list("number").over(window).alias("around")

    sliced_df = sequences.with_margins(events_df, ["key"], "time", reach=2)
    non_margin_df = sliced_df.select(
        "is_margin", collect_neighbours("key", "slice")
    ).filter("NOT is_margin")
    assert_same_rows(
        non_margin_df.select("around"), events_df.select(collect_neighbours("key"))
    )


def test_time_margins_include_all_rows_in_range_without_shuffle(spark):
    rows = [
        (n % 2 or None, at("08:00") + timedelta(seconds=30 * n), n) for n in range(400)
    ]
    events_df = make_df(spark, "key INT, time TIMESTAMP_NTZ, number INT", rows)

    def collect_neighbours(*keys: str):
        window = Window.partitionBy(*keys).orderBy("number").rangeBetween(-4, 4)
        return collect_list("number").over(window).alias("around")

    sliced_df = sequences.with_margins(
        events_df, ["key"], "time", reach=timedelta(minutes=2)
    )
    non_margin_df = sliced_df.select(
        "is_margin", collect_neighbours("key", "slice")
    ).filter("NOT is_margin")
    assert_same_rows(
        non_margin_df.select("around"), events_df.select(collect_neighbours("key"))
    )
    assert "Exchange" not in get_query_plan(sliced_df)
