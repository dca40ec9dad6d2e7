"""Tests that compare graph algorithms with reference solutions."""

import itertools
from collections import Counter

import numpy as np
import pytest

from forumscope.limits import GROUP_ROWS
from forumscope.operators.communities import detect_communities
from forumscope.operators.graph import Graph, connected_components
from forumscope.operators.pagerank import pagerank
from forumscope.plans import tag_network as plans
from forumscope.queries import tag_network
from forumscope.queries.sql import FORUM_CTES
from tests.support import collect_sorted_rows, settings, query_duckdb

TAG_EDGES_SQL = f"""{FORUM_CTES}
SELECT a.tag, b.tag, count(*) FROM tags a JOIN tags b ON a.id = b.id AND a.tag < b.tag GROUP BY ALL
"""


def make_graph(spark, edges):
    return Graph(spark.createDataFrame(edges, "a string, b string, weight bigint"))


def compute_weighted_degrees(edges):
    degrees = Counter()
    for a, b, weight in edges:
        degrees.update({a: weight, b: weight})
    return degrees


def assert_is_pagerank(rows, edges):
    assert {node: degree for node, degree, _ in rows} == compute_weighted_degrees(edges)
    node_index = {row[0]: i for i, row in enumerate(rows)}
    weights = np.zeros((len(rows), len(rows)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    coefficients = np.eye(len(rows)) - 0.85 * weights / weights.sum(axis=0)
    expected_ranks = np.linalg.solve(coefficients, np.full(len(rows), 0.15 / len(rows)))
    assert [row[2] for row in rows] == pytest.approx(expected_ranks, rel=1e-7)
    assert sum(row[2] for row in rows) == pytest.approx(1, abs=1e-12)


def modularity(rows, edges):
    """Validate ``(node, weighted degree, community)`` rows and return their modularity."""
    assert [row[:2] for row in rows] == sorted(compute_weighted_degrees(edges).items())
    community_by_node = {node: community for node, _, community in rows}
    assert all(
        community <= node and community_by_node[community] == community
        for node, community in community_by_node.items()
    )
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = sum(
        weight for a, b, weight in edges if community_by_node[a] == community_by_node[b]
    )
    community_degrees = Counter()
    for _, degree, community in rows:
        community_degrees[community] += degree
    return internal_weight / total_weight - sum(
        (d / 2 / total_weight) ** 2 for d in community_degrees.values()
    )


def test_tag_pagerank_matches_linear_system_solution(spark, sample_forum):
    rows = collect_sorted_rows(tag_network.tag_pagerank(spark, sample_forum))
    assert_is_pagerank(rows, query_duckdb(sample_forum, TAG_EDGES_SQL))


@pytest.mark.usefixtures("as_if_huge")
def test_tag_pagerank_handles_hubs_and_large_baskets(spark, awkward_forum):
    rows = collect_sorted_rows(tag_network.tag_pagerank(spark, awkward_forum))
    assert_is_pagerank(rows, query_duckdb(awkward_forum, TAG_EDGES_SQL))


def test_pagerank_converges_on_stars_paths_and_disconnected_components(spark):
    edges = [("hub", f"leaf{i}", 1 + i * i) for i in range(30)] + [("x", "y", 1)]
    edges += [(f"step{i}", f"step{i + 1}", 1) for i in range(20)]
    assert_is_pagerank(collect_sorted_rows(pagerank(make_graph(spark, edges))), edges)


def test_connected_components_handles_long_paths(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}", 1) for i in range(200) if i != 149]
    expected = [
        (f"n{i:03d}", *(("n000", 150) if i < 150 else ("n150", 51))) for i in range(201)
    ]
    assert (
        collect_sorted_rows(connected_components(make_graph(spark, edges).links))
        == expected
    )


def test_tag_communities_have_high_modularity(spark, sample_forum):
    rows = collect_sorted_rows(tag_network.tag_communities(spark, sample_forum))
    assert modularity(rows, query_duckdb(sample_forum, TAG_EDGES_SQL)) >= 0.45


@pytest.mark.usefixtures("either_plan")
def test_modularity_is_non_negative_on_unstructured_graph(spark, awkward_forum):
    rows = collect_sorted_rows(tag_network.tag_communities(spark, awkward_forum))
    assert modularity(rows, query_duckdb(awkward_forum, TAG_EDGES_SQL)) >= 0


def test_communities_match_planted_cliques(spark):
    edges = [
        (f"{clique}{i}", f"{clique}{j}", 5)
        for clique in "abcd"
        for i, j in itertools.combinations(range(5), 2)
    ]
    edges += [("a1", "b1", 1), ("b2", "c2", 1), ("c3", "d3", 1)]
    rows = collect_sorted_rows(detect_communities(make_graph(spark, edges)))
    assert [community for _, _, community in rows] == [
        f"{node[0]}0" for node, _, _ in rows
    ]


@pytest.mark.parametrize("group_rows", [3, 256, 1000])
@pytest.mark.parametrize(("own", "shared"), [(200, []), (299, ["z"])])
def test_each_large_basket_forms_one_community(spark, group_rows, own, shared):
    baskets = [[f"{prefix}{i:03d}" for i in range(own)] + shared for prefix in "abcd"]
    rows = [(id_, tag) for id_, tags in enumerate(baskets) for tag in tags]
    with settings(spark, {GROUP_ROWS.setting: group_rows}):
        assignments = collect_sorted_rows(
            plans.tag_communities(spark.createDataFrame(rows, "id int, tag string"))
        )
    assert all(
        community == f"{tag[0]}000"
        for tag, _, community in assignments
        if tag not in shared
    )
    edges = [(*pair, 1) for tags in baskets for pair in itertools.combinations(tags, 2)]
    assert modularity(assignments, edges) >= 0.74


def test_tag_families_avoid_pair_explosion_for_two_large_baskets(spark):
    first_basket_df, second_basket_df = (
        spark.range(start, start + 100_000).selectExpr(
            f"{start} AS key", "string(id) AS tag"
        )
        for start in (100_000, 150_000)
    )
    small_basket_df = spark.createDataFrame(
        [(1, "100000"), (1, "150007")], "id int, tag string"
    )
    families_df = plans.tag_families(
        small_basket_df.union(first_basket_df).union(second_basket_df)
    )
    assert collect_sorted_rows(families_df.groupBy("family_size").count()) == [
        (1, 99_999),
        (50_001, 50_001),
    ]


def test_single_edge_forms_one_community(spark):
    rows = collect_sorted_rows(detect_communities(make_graph(spark, [("a", "b", 3)])))
    assert rows == [("a", 3, "a"), ("b", 3, "a")]


def test_large_basket_pairs_are_not_materialized(spark):
    large_basket_df = spark.range(100_000).selectExpr(
        "0 AS key", "format_string('t%05d', id) AS tag"
    )
    small_basket_rows = [(1, "t00001"), (1, "t00002"), (2, "x"), (2, "y")]
    tags_df = spark.createDataFrame(small_basket_rows, "id int, tag string").union(
        large_basket_df
    )
    families_df = plans.tag_families(tags_df).filter("family_size > 1")
    assert collect_sorted_rows(families_df) == [
        ("t00001", "t00001", 2),
        ("t00002", "t00001", 2),
    ]
    rows = collect_sorted_rows(plans.tag_communities(tags_df))
    assert Counter(degree for _, degree, _ in rows) == {
        99_999: 99_998,
        100_000: 2,
        1: 2,
    }
    assert rows[-2:] == [("x", 1, "x"), ("y", 1, "x")]

    basket_community_sizes = Counter(community for _, _, community in rows[:-2])
    internal_degree = (
        sum(n * (n - 1) for n in basket_community_sizes.values())
        + 2 * (rows[1][2] == rows[2][2])
        + 2
    )
    community_degrees = [
        sum(row[1] for row in rows if row[2] == community)
        for community in [*basket_community_sizes, "x"]
    ]
    assert internal_degree * sum(community_degrees) >= sum(
        degree**2 for degree in community_degrees
    )
