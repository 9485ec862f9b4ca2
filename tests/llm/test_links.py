"""Links between similar sets: they join the components that all links would join."""

from __future__ import annotations

import numpy as np

from tickerpulse.llm.near_duplicates import joining_links


def _joined(count: int, labels: np.ndarray, links: list[tuple[int, int]]) -> list[int]:
    """For each set, the smallest one in the component that labels and links make together."""
    group = [int(np.flatnonzero(labels == label)[0]) for label in labels]
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_links_join_what_all_similar_pairs_join():
    draw = np.random.default_rng(8)
    for _ in range(60):
        bases = [draw.integers(0, 60, int(draw.integers(1, 30))) for _ in range(5)]
        sets = []
        for _ in range(int(draw.integers(2, 40))):
            changed = bases[draw.integers(0, 5)].copy()
            changed[draw.integers(0, len(changed), 2)] = draw.integers(0, 200, 2)
            sets.append(np.unique(changed).astype(np.uint64))
        count = len(sets)
        labels = draw.integers(0, count, count)
        similar = [(i, j) for i in range(count) for j in range(i)
                   if 4 * len(np.intersect1d(sets[i], sets[j])) >= 3 * len(np.union1d(sets[i], sets[j]))]
        links = joining_links(np.arange(count), labels, sets)
        assert {(max(a, b), min(a, b)) for a, b in links} <= set(similar)
        assert _joined(count, labels, links) == _joined(count, labels, similar)
