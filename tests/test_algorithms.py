"""Test the distributed algorithms against brute-force reference implementations."""

import random
import statistics
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_tuples
from wardhouse.operators.graphs import (
    connected_components,
    resolve_chains,
    shortest_paths,
)
from wardhouse.operators.labels import match_labels, match_term_table
from wardhouse.operators.medians import grouped_median
from wardhouse.operators.numbering import assign_ordered_ids, assign_row_ids
from wardhouse.operators.relational import create_literal_df, lookup
from wardhouse.operators.similarity import set_similarity_join

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
EDGE_SCHEMA = "source int, target int"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_join_with_null_keys_and_mixed_key_types(spark, how):
    df = create_literal_df(spark, zip([1, 1, 2, None]), "key int")
    lookup_df = create_literal_df(
        spark, [(1, "a"), (2**40, "b"), (None, "c")], "key bigint, name string"
    )
    assert to_sorted_tuples(lookup(df, lookup_df, "key", how)) == to_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_ordered_ids_follow_global_sort_order_across_range_partitions(spark, settings):
    settings(NO_COALESCE_CONF)
    keys = [f"{random.Random(n).random()}" for n in range(3000)]
    df = create_literal_df(spark, zip([*keys, None]), "key string")
    numbered_df = assign_ordered_ids(df, ["key"], "id", after=10)
    assert to_sorted_tuples(numbered_df) == list(
        enumerate([*sorted(keys), None], start=11)
    )


def row_ids(df, skew_threshold):
    group_counts_df = df.groupBy("key", (F.col("key") * 30_000).alias("rank")).count()
    return assign_row_ids(df, group_counts_df, "id", crowded_rows=skew_threshold)


@pytest.mark.parametrize(
    ("partitions", "crowded_rows"), [(1, 5000), (13, 5000), (5, 200)]
)
def test_row_ids_do_not_depend_on_partitioning(
    spark, settings, partitions, crowded_rows
):
    settings(NO_COALESCE_CONF)
    df = spark.range(2000).selectExpr("id * id % 13 AS key", "nullif(id % 5, 0) AS b")
    sorted_rows = sorted(df.collect(), key=lambda row: (row.key, row.b or 5))
    assert to_sorted_tuples(row_ids(df.repartition(partitions), crowded_rows)) == [
        (row_id, 30_000 * key, b)
        for row_id, (key, b) in enumerate(sorted_rows, start=1)
    ]


def test_row_ids_spread_skewed_duplicate_rows_across_partitions(spark, settings):
    settings(NO_COALESCE_CONF | {"spark.sql.files.minPartitionNum": "8"})
    numbered_df = row_ids(
        spark.range(0, 8000, 1, 16).selectExpr("1 AS key", "'same' AS a"), 100
    )
    assert to_sorted_tuples(numbered_df, "id") == list(zip(range(1, 8001)))
    partition_counts_df = (
        numbered_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 2000


def test_grouped_median_is_exact_for_small_and_large_groups(spark):
    rng = random.Random(3)
    sizes = [1, 2, 3, 10, 999, 1000, 1001, 1002, 4001, 60_000]
    groups = {
        f"spread{size}": [rng.gauss(0, 1e3) for _ in range(size)] for size in sizes
    }
    groups["two values"] = [1.0] * 3000 + [5.0] * 3000
    groups["mostly ties"] = [float(rng.randrange(4)) for _ in range(5000)]
    df = create_literal_df(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v double",
    )
    medians_df = grouped_median(df.repartition(7), ["key"], "v")
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert to_sorted_tuples(medians_df, "key", "n", "median") == sorted(expected)


def shortest_distances(start, edges):
    distances, frontier = {start: 0}, {start}
    while frontier:
        hops = max(distances.values()) + 1
        frontier = {target for source, target in edges if source in frontier} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_shortest_paths_handles_long_chains_shortcuts_and_cycles(spark):
    edges = [(n, n + 1) for n in range(40)]
    edges += [(3, 20), (30, 25), (7, 7), (0, 1), (50, 51), (51, 50)]
    expected = [
        (start, node, hops)
        for start in range(52)
        for node, hops in shortest_distances(start, edges).items()
        if hops
    ]
    assert to_sorted_tuples(
        shortest_paths(create_literal_df(spark, edges, EDGE_SCHEMA))
    ) == sorted(expected)


def test_resolve_chains_drops_dangling_and_cyclic_chains(spark):
    resolvable = [(n, n + 1, n == 20) for n in range(21)]
    unresolvable = [
        (30, 31, False),
        (31, 32, False),
        (32, 31, False),
        (40, 41, False),
        (50, 50, False),
    ]
    edges_df = create_literal_df(
        spark, resolvable + unresolvable, f"{EDGE_SCHEMA}, arrived boolean"
    )
    assert to_sorted_tuples(resolve_chains(edges_df)) == [
        (n, 21, 21 - n) for n in range(21)
    ]


def test_connected_components_handles_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((499, n) for n in range(300, 499)), (900, 900)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    roots = {}
    for node in sorted({source for source, _ in undirected_edges}):
        if node not in roots:
            roots |= dict.fromkeys(shortest_distances(node, undirected_edges), node)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        to_sorted_tuples(
            connected_components(create_literal_df(spark, edges, EDGE_SCHEMA))
        )
        == expected
    )


@pytest.mark.parametrize("weighted", [False, True])
def test_similarity_join_finds_every_pair_once(spark, weighted):
    rng = random.Random(7)
    weights = {f"w{n}": rng.randint(1, 9) if weighted else 1 for n in range(14)}
    left, right = (
        {tuple(sorted(rng.sample(list(weights), rng.randrange(7)))) for _ in range(90)}
        for _ in range(2)
    )

    def sum_weights(words):
        return sum(weights[word] for word in words)

    scores = [
        (list(a), list(b), sum_weights({*a} & {*b}) / sum_weights({*a, *b}))
        for a, b in product(left, right)
        if a or b
    ]
    pairs_df = set_similarity_join(
        create_literal_df(spark, zip(left), "words array<string>"),
        create_literal_df(spark, zip(right), "words array<string>"),
        0.4,
        (
            create_literal_df(spark, weights.items(), "word string, weight int")
            if weighted
            else None
        ),
    )
    assert any(score == 0.4 for *_, score in scores)
    assert_same_rows(pairs_df.collect(), [pair for pair in scores if pair[2] >= 0.4])


def test_indexed_term_search_matches_full_label_scan(spark):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices("abÉ%_\\\n\U0001f600", k=rng.randrange(9)))
        for _ in range(150)
    ]
    labels_df = create_literal_df(
        spark, enumerate([*texts, None], start=1), "code bigint, description string"
    )
    terms = [
        "".join(rng.choices("Abé%_\\\U0001f600", k=rng.randint(1, 5)))
        for _ in range(60)
    ]
    indexed_matches_df = match_term_table(
        labels_df, create_literal_df(spark, zip(terms), "term string")
    )
    assert to_sorted_tuples(indexed_matches_df) == to_sorted_tuples(
        match_labels(labels_df, terms)
    )
