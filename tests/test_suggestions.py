"""Suggestions match brute-force scoring of every feature and technology pair while processing far fewer rows."""

from random import Random
from unittest.mock import Mock

import pytest

from tests.helpers import make_attempt, make_df, pages_from_attempts, rows, scripts
from webstrata.learning import suggestions
from webstrata.learning.suggestions import SMOOTHING, suggest_missing
from webstrata.learning.traits import build_site_features
from webstrata.operators.catalog import Catalog
from webstrata.operators.frames import join_lookup

NAMES = [f"lib{letter}" for letter in "abcdefghijklmnop"]
DETECTABLE = NAMES[:10]


@pytest.fixture(scope="module")
def crawl(spark):
    """Build synthetic pages, a catalog and audit labels. Stacks range from empty to every catalog technology."""
    rng, attempts, labels = Random(0), [], []
    for n in range(66):
        stack = DETECTABLE[: n % 11]
        sources = (f"/{name}.js" for name in (*stack, f"theme{n % 7}", f"own{n}"))
        attempts.append(make_attempt(n, f"s{n}.test", scripts(*sources)))
        if n % 5:
            labels += [
                (f"s{n}.test", name)
                for name in (*DETECTABLE[:8], *rng.sample(NAMES, 3), None)
            ]
    catalog = Catalog(
        make_df(
            spark,
            "signatures",
            [(name, name, "script", None, name) for name in DETECTABLE],
        )
    )
    return (
        pages_from_attempts(spark, attempts),
        catalog,
        make_df(spark, "known_stacks", labels),
    )


@pytest.fixture(scope="module")
def sites(crawl):
    return build_site_features(*crawl).collect()


@pytest.fixture
def lookups(monkeypatch):
    """Spy on `join_lookup`, which shuffles its input when the model is large."""
    spy = Mock(wraps=join_lookup)
    monkeypatch.setattr(suggestions, "join_lookup", spy)
    return spy


def brute_force(sites) -> list[tuple]:
    training = [site for site in sites if site.known is not None and not site.held_out]
    known_technologies = {name for site in training for name in site.known}

    def smoothed_rate(feature: str, name: str) -> float:
        labels = [
            name in site.known
            for site in training
            if feature in site.traits and name not in site.technologies
        ]
        return sum(labels) / (len(labels) + SMOOTHING)

    expected = []
    for site in sites:
        candidates = sorted(known_technologies - set(site.technologies))
        scores = {
            name: max(smoothed_rate(feature, name) for feature in site.traits)
            for name in candidates
        }
        top_names = sorted(candidates, key=scores.get, reverse=True)[:3]
        expected += [
            (site.site, rank, site.held_out, name, scores[name])
            for rank, name in enumerate(top_names, 1)
        ]
    return sorted(expected)


def test_large_stack_does_not_increase_lookup_rows(crawl, sites, lookups):
    assert rows(suggest_missing(*crawl).rows) == brute_force(sites)
    assert lookups.call_args.args[0].count() <= sum(len(site.traits) for site in sites)


@pytest.mark.parametrize(("hints_per_broadcast", "has_room"), [(0, False), (130, True)])
def test_model_over_broadcast_limit_matches_brute_force(
    crawl, sites, lookups, hints_per_broadcast, has_room
):
    assert rows(
        suggest_missing(*crawl, hints_per_broadcast=hints_per_broadcast).rows
    ) == brute_force(sites)
    shuffled_features = {
        feature for (feature,) in rows(lookups.call_args.args[0], "trait")
    }
    assert "path:own1" in shuffled_features
    assert shuffled_features.isdisjoint({"any", "path:liba", "uses:liba"}) == has_room
