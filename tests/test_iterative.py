"""Iterative graph jobs against plain-Python versions."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from plaza.plans import friends
from tests import brute


@pytest.fixture(scope="module")
def graph(data_root):
    d = f"{data_root}/sf0.001"
    t = pq.read_table(f"{d}/friend_lists.parquet").to_pylist()
    lines = [(r["user_id"], r["friends"]) for r in t]
    f = brute.listings(lines)
    return d, lines, f, brute.two_way(f)


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_connected_components(spark, graph):
    d, lines, f, _ = graph
    assert as_dict(friends.connected_components(spark, d)) == brute.components(
        brute.nodes(lines, f), brute.undirected(f))


def test_hops_from_user(spark, graph):
    d, _, _, n = graph
    assert as_dict(friends.friend_hops_from_user(spark, d, source=1)) == brute.bfs(n, 1)


def test_pagerank(spark, graph):
    d, lines, f, _ = graph
    got = as_dict(friends.user_pagerank(spark, d))
    want = brute.pagerank(brute.nodes(lines, f), f)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[k] - want[k]) / want[k] for k in want) < 1e-4


def test_label_propagation(spark, graph):
    d, lines, _, n = graph
    assert as_dict(friends.label_propagation_communities(spark, d)) == brute.label_propagation(
        brute.owners(lines), n)


def test_core_numbers(spark, graph):
    d, lines, _, n = graph
    assert as_dict(friends.k_core_numbers(spark, d)) == brute.core_numbers(brute.owners(lines), n)


def test_two_hop_reach_within_tolerance(spark, graph):
    d, _, _, n = graph
    got = as_dict(friends.approx_two_hop_reach(spark, d))
    want = brute.two_hop_reach(n)
    assert set(got) == set(want)
    errors = sorted(abs(got[k] - want[k]) / want[k] for k in want)
    assert errors[int(0.99 * (len(errors) - 1))] <= 0.05 and errors[-1] <= 0.15


def test_components_of_a_made_up_graph(spark, make_tables):
    # Two chains and an isolated user; 9 is only ever listed.
    d = make_tables(friend_lists=[(5, "4"), (4, "3"), (3, "2"), (2, "1"), (8, "9"), (7, "")])
    got = as_dict(friends.connected_components(spark, d))
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 7, 8: 8, 9: 8}


def test_core_numbers_send_no_table_through_the_driver(spark, make_tables, round_plans):
    # A ring of six users and a seventh outside it.
    lines = [(i, f"{i % 6 + 1},{(i - 2) % 6 + 1}") for i in range(1, 7)] + [(7, "")]
    assert as_dict(friends.k_core_numbers(spark, make_tables(friend_lists=lines))) == {**dict.fromkeys(range(1, 7), 2), 7: 0}
    assert not any("Broadcast" in plan for plan in round_plans)


def test_pagerank_leaves_links_in_place(spark, make_tables, round_plans):
    # A ring of six users and a seventh outside it.
    lines = [(i, f"{i % 6 + 1},{(i - 2) % 6 + 1}") for i in range(1, 7)] + [(7, "")]
    ranks = as_dict(friends.user_pagerank(spark, make_tables(friend_lists=lines)))
    assert all(abs(ranks[i] - ranks[1]) < 1e-9 and ranks[i] > ranks[7] for i in range(1, 7))
    assert any("Bucketed: true" in plan for plan in round_plans)
