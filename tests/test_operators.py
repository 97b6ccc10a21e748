"""Test generic operators against brute-force results on inputs with hot keys and edge cases."""

import math
import random
from collections import Counter, defaultdict
from ipaddress import IPv4Address
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, zeroifnull

from orderloom.operators.graph import (
    connected_components,
    resolve_chains,
    hop_distances,
)
from orderloom.operators.ip_location import geolocate_ips
from orderloom.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from orderloom.operators.ranking import exact_percentiles
from orderloom.operators.sequences import Sequences
from tests.samples import make_dataset, collect_tuples


@pytest.fixture
def draw():
    return random.Random(11)


def test_sequences_match_native_window_functions(spark, many_partitions, draw):
    keys = ["hot"] * 6 + [None, None, "a", "z"]
    values = [None] * 40 + [1, -2, 3]
    df = spark.createDataFrame(
        [(draw.choice(keys), step, draw.choice(values)) for step in range(300)],
        "key string, step int, value bigint",
    )
    value = col("value")
    sequences = Sequences.of(df, ["key"], ["step"])
    chunked = (
        sequences.running_sum(total=value)
        .last_known(known=value)
        .previous(before=value)
    )

    window = Window.partitionBy("key").orderBy("step")
    expected_df = df.select(
        "*",
        zeroifnull(F.sum(value).over(window)),
        last(value, ignorenulls=True).over(window),
        lag(value).over(window),
    )
    assert collect_tuples(chunked.rows) == collect_tuples(expected_df)
    assert sequences.tails.filter("key = 'hot'").select("_chunk").distinct().count() > 2


def test_percentiles_are_exact(spark, many_partitions, draw):
    groups = {
        size: sorted(draw.choices(range(-50, 50), k=size)) for size in (1, 2, 100, 777)
    }
    counts = [
        (size, *entry) for size in groups for entry in Counter(groups[size]).items()
    ]
    histogram_df = spark.createDataFrame(counts, "key int, value int, count bigint")
    result_df = exact_percentiles(
        histogram_df, ["key"], "value", p50=50, p99=99, p100=100
    )
    assert set(collect_tuples(result_df)) == {
        (
            size,
            *(values[math.ceil(size * percent / 100) - 1] for percent in (50, 99, 100)),
        )
        for size, values in groups.items()
    }


def test_each_ip_matches_narrowest_containing_block(spark, draw):
    blocks = [(0, 1, 2**32 - 1)]
    for block_id in range(1, 150):
        start = 2**31 + draw.randrange(
            -(2 ** draw.randrange(1, 30)), 2 ** draw.randrange(1, 30)
        )
        blocks.append(
            (block_id, start, start + draw.randrange(2 ** draw.randrange(30)))
        )
    ips = {
        bound + offset
        for _, *bounds in blocks
        for bound in bounds
        for offset in (-1, 0, 1)
    } - {2**32}

    def find_narrowest_block(ip):
        matches = [
            (end - start, block) for block, start, end in blocks if start <= ip <= end
        ]
        return min(matches, default=(0, None))[1]

    ips_df = spark.createDataFrame(
        [(str(IPv4Address(ip)),) for ip in ips], "customer_ip string"
    )
    block_rows = [
        dict(zip(("block_id", "first_ip", "last_ip"), block)) for block in blocks
    ]
    result_df = geolocate_ips(ips_df, make_dataset(spark, "ip_blocks", block_rows))
    assert dict(collect_tuples(result_df, "ip_number", "block_id")) == {
        ip: find_narrowest_block(ip) for ip in ips
    }


@pytest.fixture
def edges(draw):
    """Return the edges of a sparse random graph, a path, a cycle and a star."""
    random_edges = [tuple(draw.sample(range(80), 2)) for _ in range(60)]
    path = draw.sample(range(100, 160), 60)
    cycle = [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    return (
        random_edges
        + list(zip(path, path[1:]))
        + cycle
        + [(300, 301 + n) for n in range(50)]
    )


def compute_distances(source, edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components(spark, edges):
    components = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "node int, other int")
    for node, component in collect_tuples(
        connected_components(edges_df), "node", "component"
    ):
        components[component].append(node)
    assert sum(map(len, components.values())) == len(
        {node for edge in edges for node in edge}
    )
    for component, nodes in components.items():
        assert set(nodes) == set(compute_distances(component, edges))


def test_hop_distances(spark, edges):
    sources = [1, 2, 3, 3, *range(100, 106), 200, 204, 305, 999]
    expected = {}
    for source in sources:
        for node, hops in compute_distances(source, edges).items():
            expected[node] = min(expected.get(node, (hops, source)), (hops, source))
    adjacency_lists = [(node, list(edge)) for edge in edges for node in edge]
    result_df = hop_distances(
        spark.createDataFrame(adjacency_lists, "node int, neighbours array<int>"),
        spark.createDataFrame([(source,) for source in sources], "node int"),
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_hop_distances_converge_in_few_iterations_on_long_path(spark):
    path_df = spark.range(600).selectExpr(
        "id AS node", "array(id - 1, id + 1) AS neighbours"
    )
    result_df = hop_distances(path_df, path_df.filter("node = 0"))
    assert sorted(collect_tuples(result_df.filter("node >= 0"))) == [
        (node, node, 0) for node in range(601)
    ]
    assert len({file.rsplit("/", 1)[0] for file in result_df.inputFiles()}) < 30


def test_resolve_chains(spark, draw):
    targets = {
        node: draw.choice([None, *draw.sample(range(210), 30)]) for node in range(200)
    }
    targets.update({node: node + 1 for node in range(300, 370)})
    targets.update({370: None, 400: 400, 401: 402, 402: 401, 403: 402})

    def resolve_node(node):
        for hops in range(len(targets) + 1):
            if node not in targets:
                return "dangling", None, None
            if targets[node] is None:
                return "resolved", node, hops
            node = targets[node]
        return "loop", None, None

    result_df = resolve_chains(
        spark.createDataFrame(list(targets.items()), "node int, target int")
    )
    assert sorted(collect_tuples(result_df, "node", "status", "target", "hops")) == [
        (node, *resolve_node(node)) for node in sorted(targets)
    ]


@pytest.fixture
def baskets(draw):
    sizes = [draw.randrange(1, 5) for _ in range(150)] + list(range(14, 26))
    items = [f"{number:02d}" for number in range(45)]
    baskets = [sorted({"00", *draw.sample(items, size)}) for size in sizes]
    return baskets + baskets[-2:] + baskets[:10]


def count_frequent_itemsets(baskets, sizes, min_support):
    counts = Counter(
        itemset
        for items in baskets
        for n in sizes
        for itemset in combinations(items, n)
    )
    return sorted(entry for entry in counts.items() if entry[1] >= min_support)


def make_basket_df(spark, baskets):
    return spark.createDataFrame(
        list(enumerate(baskets)), "basket_id int, items array<string>"
    )


@pytest.mark.parametrize("at_least", [1, 3, 7])
def test_frequent_pairs(spark, baskets, at_least):
    actual = collect_tuples(
        find_frequent_pairs(make_basket_df(spark, baskets), at_least)
    )
    assert sorted(((a, b), n) for a, b, n in actual) == count_frequent_itemsets(
        baskets, [2], at_least
    )


def test_frequent_itemsets(spark, baskets):
    actual = collect_tuples(
        find_frequent_itemsets(make_basket_df(spark, baskets), 5, 4)
    )
    assert sorted((tuple(items), n) for items, n in actual) == count_frequent_itemsets(
        baskets, [2, 3, 4], 5
    )


def test_frequent_pairs_avoid_pair_explosion_on_large_baskets(spark):
    large_basket = [f"{number:05d}" for number in range(60_000)]
    baskets_df = make_basket_df(spark, [large_basket, large_basket, ["00007", "59999"]])
    assert collect_tuples(find_frequent_pairs(baskets_df, 3)) == [("00007", "59999", 3)]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        previous_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            substitution_cost = previous_row[i] + (source_char != target_char)
            row.append(min(row[-1] + 1, previous_row[i + 1] + 1, substitution_cost))
    return row[-1]
