"""Tests for the operators against brute-force reference implementations in plain Python."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lessontrail.operators import (
    graph,
    parsing,
    ranking,
    regions,
    sequences,
    similarity,
)
from lessontrail.operators.dedup import deduplicate_events
from tests.support import (
    make_event,
    create_events_df,
    create_df,
    sort_rows,
    line,
    collect_sorted_rows,
)


def test_parse_log_lines_reports_validation_errors(spark):
    # The malformed lines are intentional.
    cases = {
        line(): (None, 17, None),
        line() + "\t\t": (None, 17, None),
        line(level="+1", start_video_time=2**31): (None, 17, None),
        "": ("field_count", 1, None),
        "a\tb\t\t": ("field_count", 2, None),
        line(event_time=""): ("field_count", 16, None),
        line(level="x") + "\tmore": ("field_count", 18, None),
        line(is_vip=" 1", video_length="x"): ("bad_number", 17, "is_vip"),
        line(video_length=2**31, event_time=-1): ("bad_number", 17, "video_length"),
        line() + "\n": ("bad_number", 17, "event_time"),
        line(event_time=10**10): ("bad_time", 17, "event_time"),
        None: ("no_line", None, None),
    }
    parsed_df = parsing.parse_log_lines(
        create_df(spark, "line string", [(text,) for text in cases])
    )
    validation_df = parsed_df.select(
        "line", F.struct("reason", "field_count", "bad_field")
    )
    assert dict(validation_df.collect()) == cases


def test_line_is_split_only_once(spark):
    lines_df = spark.range(1).selectExpr("string(id) AS line")
    plan = (
        parsing.parse_valid_events(lines_df)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("split(") == 1


def test_deduplicate_events_keeps_records_intact_and_avoids_key_collisions(spark):
    rows = [
        make_event(level=10, os="a"),
        make_event(level=9, os="z"),
        make_event(uid="a:b", event_key="c"),
        make_event(uid="a", event_key="b:c"),
    ]
    deduplicated_rows = collect_sorted_rows(
        deduplicate_events(create_events_df(spark, rows)), "uid", "level", "os"
    )
    assert deduplicated_rows == [
        ("1", 9, "z"),
        ("a", 1, "android"),
        ("a:b", 1, "android"),
    ]


@pytest.fixture
def timelines():
    """Return distinct timestamps per key, clustered around bucket boundaries, with some buckets empty."""
    rng = random.Random(5)
    boundary_times = [
        bucket * 65536 + offset for bucket in (-1, 0, 1, 5) for offset in range(-12, 12)
    ]
    times = boundary_times + list(range(30_000, 30_040))
    sizes = {"busy": 90, "": 25, None: 25, "single": 1}
    return {key: sorted(rng.sample(times, size)) for key, size in sizes.items()}


def create_timeline_df(spark, timelines):
    rows = [(key, time) for key, times in timelines.items() for time in times]
    return create_df(spark, "key string, time bigint", rows[::-1])


def test_with_previous(spark, timelines):
    timeline_df = create_timeline_df(spark, timelines)
    result_df = sequences.with_previous(
        timeline_df, ["key"], ["time"], sequences.range_bucket("time")
    )
    assert collect_sorted_rows(result_df, "key", "time", "previous.time") == sort_rows(
        (key, time, previous_time)
        for key, times in timelines.items()
        for time, previous_time in zip(times, [None, *times])
    )


def test_with_running_sum(spark, timelines):
    timeline_df = create_timeline_df(spark, timelines)
    bucket = sequences.range_bucket("time")
    result_df = sequences.with_running_sum(
        timeline_df, ["key"], ["time"], bucket, F.col("time")
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (key, time, total)
        for key, times in timelines.items()
        for time, total in zip(times, itertools.accumulate(times))
    )


@pytest.mark.parametrize("gap, longest", [(2, 0), (0, 4), (100_000, 0)])
def test_merge_spans(spark, timelines, gap, longest):
    spans, expected = [], []
    for key, times in timelines.items():
        merged = []
        for start in times:
            end = start + start % (longest + 1)
            spans.append((key, start, end, 1))
            if merged and start - merged[-1][2] <= gap:
                merged[-1][2:] = max(merged[-1][2], end), merged[-1][3] + 1
            else:
                merged.append([key, start, end, 1])
        expected += merged
    spans_df = create_df(
        spark, "key string, first_time bigint, last_time bigint, parts int", spans
    )
    assert collect_sorted_rows(
        sequences.merge_spans(spans_df, "key", gap, longest)
    ) == sort_rows(expected)


def test_exact_percentiles(spark, timelines):
    histogram_df = create_timeline_df(spark, timelines).withColumn(
        "copies", F.expr("pmod(time, 3) + 1")
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = []
    for key, times in timelines.items():
        values = [time for time in times for _ in range(time % 3 + 1)]
        ranks = [
            math.ceil(percentile * len(values) / 100)
            for percentile in percentiles.values()
        ]
        expected.append((key, *[values[rank - 1] for rank in ranks]))
    result_df = ranking.exact_percentiles(
        histogram_df, "key", "time", "copies", percentiles
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("max_broadcast_ranges", [1000, 0])
def test_with_province_handles_overlapping_ip_ranges(spark, max_broadcast_ranges):
    rng = random.Random(2)
    ip_ranges = [
        (low, low + rng.choice([-3, 0, 900, 70_000]), rng.choice([f"r{low}", "", None]))
        for low in rng.sample(range(5, 900_000), 40)
    ]
    ip_numbers = {
        bound + offset
        for *bounds, _ in ip_ranges
        for bound in bounds
        for offset in (-1, 0, 1)
    }
    expected = []
    for ip_number in ip_numbers:
        matching_ranges = [
            (low, region) for low, high, region in ip_ranges if low <= ip_number <= high
        ]
        low, region = max(matching_ranges, default=(None, None))
        ip = ".".join(map(str, ip_number.to_bytes(4)))
        expected.append(
            (ip, ip_number, low, regions.UNKNOWN_REGION if region is None else region)
        )
    result_df = regions.with_province(
        create_df(spark, "ip string", [row[:1] for row in expected]),
        create_df(spark, "ip_lo bigint, ip_hi bigint, region string", ip_ranges),
        max_broadcast_ranges,
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(500)]
    star = [("s", f"s{n}") for n in range(200)]
    edges_df = create_df(
        spark, "src string, dst string", [*chain, *star, ("p", "pp"), ("pp", "p")]
    )
    nodes_by_component = defaultdict(set)
    for node, component in graph.connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    expected = [{"p", "pp"}, set(itertools.chain(*star)), set(itertools.chain(*chain))]
    assert sorted(nodes_by_component.values(), key=len) == expected


def test_nearest_sources_has_no_depth_limit_and_breaks_ties(spark):
    nodes = [f"{n:02d}" for n in range(30)]
    cliques = [(list(pair),) for pair in itertools.pairwise(nodes)] + [(["x", "y"],)]
    sources_df = create_df(spark, "node string", [("00",), ("12",), ("alone",)])
    cliques_df = create_df(spark, "nodes array<string>", cliques)
    result_df = graph.nearest_sources(cliques_df, sources_df)
    expected = [
        (node, *min((n, "00"), (abs(n - 12), "12"))) for n, node in enumerate(nodes)
    ]
    assert collect_sorted_rows(result_df) == [*expected, ("alone", 0, "alone")]


def test_nearest_sources_on_very_long_chain(spark):
    cliques_df = spark.range(5000).selectExpr(
        "array(string(id), string(id + 1)) AS nodes"
    )
    result_df = graph.nearest_sources(
        cliques_df, create_df(spark, "node string", [("0",)])
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (str(n), n, "0") for n in range(5001)
    )


def test_nearest_sources_handles_cycles_and_branches(spark):
    rng = random.Random(4)
    cliques = [rng.sample(range(90), rng.choice([2, 2, 2, 3])) for _ in range(60)]
    cliques += [
        [start + n, start + (n + 1) % 7] for start in (84, 100, 200) for n in range(7)
    ]
    nearest = {source: (0, f"{source:03d}") for source in (1, 2, 85, 100)}
    for clique in cliques * 30:
        for src, dst in itertools.permutations(clique, 2):
            if src in nearest:
                candidate = (nearest[src][0] + 1, nearest[src][1])
                nearest[dst] = min(nearest.get(dst, candidate), candidate)
    result_df = graph.nearest_sources(
        create_df(
            spark,
            "nodes array<string>",
            [([f"{n:03d}" for n in nodes],) for nodes in cliques],
        ),
        create_df(
            spark,
            "node string",
            [(source,) for hops, source in nearest.values() if not hops],
        ),
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (f"{node:03d}", *label) for node, label in nearest.items()
    )


def test_page_rank_does_not_add_edges_for_dangling_nodes(spark, monkeypatch):
    captured_edge_dfs, original_walk = [], graph.walk
    monkeypatch.setattr(
        graph,
        "walk",
        lambda *args: captured_edge_dfs.append(args[1]) or original_walk(*args),
    )
    edges_df = create_df(spark, "src bigint, dst bigint, weight bigint", [(0, 1, 1)])
    scores_df = graph.page_rank(
        spark.range(50).toDF("node"), edges_df, iterations=2, damping=0.5
    )
    assert (
        collect_sorted_rows(captured_edge_dfs[0]) == [(0, 1, 0.5)]
        and scores_df.count() == 50
    )


def test_page_rank_with_dangling_nodes(spark):
    nodes = ["", ":", "a", "b", "dead end", "island"]
    edges = [
        ("", "a", 1),
        ("", "dead end", 3),
        ("a", "b", 2),
        ("b", "", 1),
        ("b", ":", 1),
    ]
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {node: 0.2 / len(nodes) + 0.8 * contributions[node] for node in nodes}
    result_df = graph.page_rank(
        create_df(spark, "node string", [(node,) for node in nodes]),
        create_df(spark, "src string, dst string, weight bigint", edges),
        iterations=7,
        damping=0.8,
    )
    assert dict(result_df.collect()) == pytest.approx(scores, rel=1e-12)


@pytest.mark.parametrize(
    "limits",
    [
        {"slice_items": 5, "max_hubs": 0},
        {"max_hubs": 1},
        {"slice_items": 7, "max_hubs": 4},
        {"max_hubs": 5, "tile_items": 3},
        {"max_hubs": 90, "tile_items": 30},
    ],
    ids=["no hub", "one hub", "too many hubs", "tiny tiles", "masks of two words"],
)
def test_top_jaccard_partners_is_exact_regardless_of_hub_limits(spark, limits):
    rng = random.Random(3)
    users_by_item = defaultdict(set)
    for user, num_items in enumerate(
        [80, 70, 50, 40, 30] + [4] * 25 + [2] * 45 + [1] * 20
    ):
        for item in rng.sample(range(80), num_items):
            users_by_item[str(item)].add(str(user))
    expected = []
    for item, users in users_by_item.items():
        ranked_partners = sorted(
            (
                -len(users & partner_users) / len(users | partner_users),
                partner,
                len(users & partner_users),
            )
            for partner, partner_users in users_by_item.items()
            if partner != item and len(users & partner_users) >= 2
        )
        for rank, (negated_jaccard, partner, shared_count) in enumerate(
            ranked_partners[:3], start=1
        ):
            expected.append((item, rank, partner, shared_count, -negated_jaccard))
    rows = [(item, user) for item, users in users_by_item.items() for user in users]
    memberships_df = create_df(spark, "item string, user string", rows)
    result_df = similarity.top_jaccard_partners(memberships_df, 3, **limits)
    assert collect_sorted_rows(result_df) == sort_rows(expected)
