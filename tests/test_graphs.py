"""Test graph algorithms and similarity search against brute-force implementations."""

from collections import Counter
from fractions import Fraction
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from tests.helpers import rows
from webstrata.dataset import Dataset
from webstrata.operators import graphs
from webstrata.operators.detect import detect_site_stacks
from webstrata.operators.similarity import find_candidate_pairs, find_similar_sites


def table(spark, records, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*records)))))


def test_connected_components_on_long_chains_stars_and_random_edges(spark):
    rng = Random(2)
    edges = [*pairwise(range(300)), *pairwise(rng.sample(range(300, 600), 300))]
    edges += [(999, leaf) for leaf in range(600, 700)]
    edges += [
        (rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(130)
    ] + [(950, 950), (1, 0)]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    expected = sorted(
        (node, component_id)
        for node, component_id in labels.items()
        if node != component_id
    )
    assert rows(graphs.connected_components(table(spark, edges, "a", "b"))) == expected


@pytest.mark.parametrize("max_hops", [0, 8, 9])
def test_follow_pointers_resolves_paths_up_to_max_hops(spark, max_hops):
    pointers = table(
        spark,
        [*((node + 1, node) for node in range(20)), (30, 31), (31, 30)],
        "node",
        "next",
    )
    walks = rows(
        graphs.follow_pointers(
            spark.range(21).union(spark.range(30, 32)), pointers, max_hops
        )
    )
    assert [walk for walk in walks if walk[2] <= max_hops] == [
        (node, 0, node) for node in range(max_hops + 1)
    ]
    assert len(walks) == 23


@pytest.mark.parametrize(("iterations", "max_broadcast"), [(1, 30), (7, 0)])
def test_page_rank_matches_reference_power_iteration(
    spark, monkeypatch, iterations, max_broadcast
):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = Random(4)
    links = {
        str(node): [str(target) for target in rng.sample(range(30), node % 4)]
        for node in range(30)
    }
    score = dict.fromkeys(links, 1 / 30)
    for _ in range(iterations):
        base = (
            0.15 + 0.85 * sum(score[node] for node in links if not links[node])
        ) / 30
        score = {
            node: base
            + 0.85 * sum(score[n] / len(links[n]) for n in links if node in links[n])
            for node in links
        }
    ranked = graphs.page_rank(
        table(spark, links.items(), "node", "targets"), iterations, 0.85
    )
    assert dict(rows(ranked, "node", "score")) == pytest.approx(score, rel=1e-12)


def assert_neighbours_found(
    stacks: dict[str, list[str]],
    actual: list[tuple],
    threshold=Fraction(7, 10),
    min_size=3,
):
    tech_sets = {
        site: set(names) for site, names in stacks.items() if len(names) >= min_size
    }

    def jaccard(a, b):
        return Fraction(
            len(tech_sets[a] & tech_sets[b]), len(tech_sets[a] | tech_sets[b])
        )

    exact_counts = Counter(
        {
            a: min(5, sum(a != b and jaccard(a, b) >= threshold for b in tech_sets))
            for a in tech_sets
        }
    )
    assert (
        Counter(site for site, *_ in actual) <= exact_counts
        and len(actual) >= 0.95 * exact_counts.total()
    )
    assert len(set(actual)) == len(actual) > 0
    assert all(
        a != b and jaccard(a, b) >= threshold and score == float(jaccard(a, b))
        for a, b, score in actual
    )


@pytest.mark.parametrize(
    ("least", "min_size"), [(Fraction(7, 10), 3), (Fraction(1, 2), 1)]
)
def test_similar_sites_against_brute_force(spark, least, min_size):
    rng = Random(5)
    names = [f"t{i}" for i in range(60)]
    base_stacks = [
        rng.sample(names, size)
        for size in (0, 1, 2, 3, 5, 7, 7, 10, 10, 14, 22, 25, 30, 45)
    ]
    stacks = {f"same{i}": sorted(base_stacks[4]) for i in range(100)}
    for i in range(400):
        sampled_names = [
            name for name in rng.choice(base_stacks) if rng.random() < 0.85
        ]
        stacks[f"site{i}"] = sorted(
            {*sampled_names, *rng.sample(names, rng.randint(0, 3))}
        )
    sites = table(spark, stacks.items(), "site", "technologies")
    similar_sites = find_similar_sites(sites, least, min_size=min_size)
    assert_neighbours_found(stacks, rows(similar_sites), least, min_size)


def test_similar_sites_in_the_sample_crawls(spark, folders):
    data = Dataset(spark, folders["sample"])
    stacks = detect_site_stacks(data.pages, data.catalog)
    assert_neighbours_found(
        dict(rows(stacks, "site", "technologies")), rows(find_similar_sites(stacks))
    )


def test_candidate_pair_count_scales_roughly_linearly(spark):
    rng = Random(0)
    names = [f"t{i}" for i in range(60)]
    stacks = [(i, rng.sample(names, 12)) for i in range(8_000)]
    stack_dfs = (
        table(spark, stacks[:size], "stack", "technologies")
        for size in (2_000, 4_000, 8_000)
    )
    small, medium, large = (
        find_candidate_pairs(df, Fraction(7, 10)).count() for df in stack_dfs
    )
    assert medium < 2.5 * small and large < 2.5 * medium
