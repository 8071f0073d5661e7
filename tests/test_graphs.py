"""Tests comparing graph analyses with reference algorithms on hub, chain and clique topologies."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from tests.build import make_conversation, message, subscription
from tests.compare import assert_rows, collect_rows, select
from zonemarts.analytics import network, queries
from zonemarts.operators import graph_walks, social
from zonemarts.sources import scratch
from zonemarts.sources.scratch import materialize

HUB = 2**62


def _make_contact_pairs() -> set[tuple[int, int]]:
    rng = random.Random(5)
    return {
        *(tuple(rng.sample(range(-5, 30), 2)) for _ in range(55)),
        *((HUB, user) for user in range(10, 40)),
        *itertools.pairwise([0, 54, 52, 53, 51]),
        *itertools.combinations(range(60, 66), 2),
        (70, 71),
    }


PAIRS = _make_contact_pairs()
# Unanswered messages, self-messages and public posts do not create contact edges.
NOISE = [message(70, to=60), message(80, to=81), message(82, to=82)]
NOISE += [message(83), message(None, to=1)]
LOG = [row for pair in PAIRS for row in make_conversation(*pair) * 2] + NOISE


def build_adjacency(pairs) -> dict[int, set[int]]:
    neighbours = defaultdict(set)
    for src, dst in pairs:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return dict(neighbours)


NEIGHBOURS = build_adjacency(PAIRS)


def distances_from(source: int, neighbours=NEIGHBOURS) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_long_chain_forms_one_connected_component(snapshot):
    chain = random.Random(1).sample(range(1000, 1300), 300)
    log = [
        row for edge in itertools.pairwise(chain) for row in make_conversation(*edge)
    ]
    events_df = snapshot(log).events
    assert_rows(
        network.contact_components(events_df), [(user, 1000, 300) for user in chain]
    )


def test_core_numbers_match_peeling_algorithm(snapshot, everything_is_hot):
    remaining = set(NEIGHBOURS)
    core_numbers = {}
    k = 0
    while remaining:
        degree, node = min(
            (len(NEIGHBOURS[node] & remaining), node) for node in remaining
        )
        core_numbers[node] = k = max(k, degree)
        remaining.remove(node)
    expected = [
        (node, len(NEIGHBOURS[node]), core) for node, core in core_numbers.items()
    ]
    assert_rows(network.contact_cores(snapshot(LOG).events), expected)


def test_core_numbers_with_slowly_converging_chain(snapshot, everything_is_hot):
    clique = range(20)
    cycle = [19, 20, 21, 22, 19]
    chain = range(22, 27)
    pairs = list(itertools.combinations(clique, 2))
    pairs += [*itertools.pairwise(cycle), *itertools.pairwise(chain)]
    events_df = snapshot(
        [row for pair in pairs for row in make_conversation(*pair)]
    ).events
    cores_df = network.contact_cores(events_df)
    assert_rows(
        cores_df.select(cores_df.columns[::2]), enumerate([19] * 20 + [2] * 3 + [1] * 4)
    )


def test_core_numbers_avoid_broadcast_joins(
    snapshot, everything_is_hot, monkeypatch, capsys
):
    original_store = scratch._store

    def explain_and_store(df, path):
        df.explain()
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", explain_and_store)
    pairs = [*itertools.combinations(range(6), 2), *itertools.pairwise(range(5, 9))]
    events_df = snapshot(
        [row for pair in pairs for row in make_conversation(*pair)]
    ).events
    cores_df = network.contact_cores(events_df)
    cores_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert_rows(cores_df.select(cores_df.columns[::2]), enumerate([5] * 6 + [1] * 3))


def reference_pagerank(iterations: int) -> list[tuple]:
    edges = {*PAIRS, *((dst, src) for src, dst in PAIRS), (70, 60), (80, 81)}
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    nodes = out_degree.keys() | in_degree.keys()
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contributions = Counter()
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            n: (0.15 + 0.85 * dangling_mass) / len(nodes) + 0.85 * contributions[n]
            for n in nodes
        }
    return [(node, scores[node], in_degree[node], out_degree[node]) for node in nodes]


def test_influence_rank_matches_twenty_pagerank_iterations(snapshot):
    assert_rows(network.influence_rank(snapshot(LOG).events), reference_pagerank(20))


def test_influence_rank_is_unchanged_by_skew_handling(snapshot, everything_is_hot):
    assert_rows(
        network.influence_rank(snapshot(LOG).events, steps=3), reference_pagerank(3)
    )


def test_hops_from_largest_channel_breaks_ties_by_lowest_channel_id(snapshot):
    sources = [29, 3, 70, 99]
    source_subscriptions = [subscription(user, 5) for user in sources]
    tied_subscriptions = [subscription(user, 6) for user in (60, 61, 62, 63, 63, None)]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in distances_from(source).items():
            candidates_by_node[node].append((hops, source))
    expected = [
        (node, 5, *min(candidates)) for node, candidates in candidates_by_node.items()
    ]
    assert_rows(
        network.hops_from_largest_channel(
            snapshot(LOG + source_subscriptions + tied_subscriptions).events
        ),
        expected,
    )


def test_hops_from_largest_channel_is_empty_without_subscriptions(snapshot):
    assert_rows(network.hops_from_largest_channel(snapshot(LOG).events), [])


def test_pair_hops_match_breadth_first_search(spark, snapshot, everything_is_hot):
    pairs = list(itertools.combinations(sorted([*NEIGHBOURS, 99], reverse=True), 2))
    hops_by_pair = {pair: distances_from(pair[0]).get(pair[1], 5) for pair in pairs}
    pairs_df = spark.createDataFrame(pairs, "user_left bigint, user_right bigint")
    edges_df = materialize(social.contacts(snapshot(LOG).events))
    expected = [
        (*pair, hops if hops <= 4 else None) for pair, hops in hops_by_pair.items()
    ]
    assert_rows(graph_walks.pair_hops(pairs_df, edges_df, 4), expected)


def test_communities_separate_cliques_joined_by_bridge_edges(snapshot):
    cliques = [range(start, start + 6) for start in (10, 20, 30, 40)]
    pairs = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    log = [
        row
        for pair in [*pairs, (15, 20), (25, 30), (35, 40)]
        for row in make_conversation(*pair)
    ]
    expected = [(user, clique[0], 6) for clique in cliques for user in clique]
    assert_rows(network.contact_communities(snapshot(log + NOISE).events), expected)


def test_communities_are_connected_and_have_high_modularity(spark, sample_dir):
    edges = select(sample_dir, "FROM contacts")
    rows = collect_rows(queries.contact_communities(spark, sample_dir))
    community_by_user = {user: label for user, label, _ in rows}
    internal_edges = [
        (src, dst)
        for src, dst in edges
        if community_by_user[src] == community_by_user[dst]
    ]
    volumes = Counter(community_by_user[src] for src, _ in edges)
    modularity = len(internal_edges) / len(edges) - sum(
        (v / len(edges)) ** 2 for v in volumes.values()
    )

    assert sorted(row[0] for row in rows) == sorted({src for src, _ in edges})
    assert modularity >= 0.6
    for label, size in {row[1:] for row in rows}:
        members = distances_from(label, build_adjacency(internal_edges))
        assert (min(members), len(members)) == (label, size)


@pytest.mark.parametrize(
    "analysis",
    [
        network.contact_components,
        network.contact_communities,
        network.contact_cores,
        network.influence_rank,
    ],
)
def test_graph_analysis_is_empty_without_direct_messages(snapshot, analysis):
    assert_rows(analysis(snapshot([message(1)]).events), [])
