"""Route network search against a brute-force shortest-path computation."""

from __future__ import annotations

import itertools

from farelake.operators.network import cheapest_connection_paths, route_reachability
from farelake.operators.typed import fare_facts
from farelake.schemas import KEYED_RAW_OFFER

# Invented routes: a cycle, a cheap two-leg detour, a tie in cost, a self loop,
# an unpriced route and a NULL city.
EDGES = [
    ("A", "B", "100"),
    ("B", "C", "100"),
    ("A", "C", "250"),
    ("C", "A", "50"),
    ("C", "D", "10"),
    ("A", "D", "210"),
    ("D", "D", "1"),
    ("B", "E", "N/A"),
    (None, "A", "5"),
    ("A", "B", "300"),
]


def _raw(spark):
    rows = [(i, s, d, "2025-07-01", "2025-07-05", "7:00", "9:00", "Air", p, "2025-06-30") for i, (s, d, p) in enumerate(EDGES)]
    return spark.createDataFrame(rows, KEYED_RAW_OFFER)


def _brute(edges):
    nodes = {x for e in edges for x in e[:2]}
    best = {}
    for (s, d), w in edges.items():
        best[(s, d)] = (w, 1)
    for _ in nodes:
        for (a, b), (w1, l1) in list(best.items()):
            for (c, d), w2 in edges.items():
                if b == c and a != d:
                    cand = (w1 + w2, l1 + 1)
                    if (a, d) not in best or cand < best[(a, d)]:
                        best[(a, d)] = cand
    return best


def test_reachability_and_cheapest_paths(spark):
    raw = _raw(spark)
    hops = {(s, d): 1 for s, d, _ in EDGES if s and d and s != d}
    reach = {(r.origin, r.destination): r.legs for r in route_reachability(raw).collect()}
    expected = {k: v[1] for k, v in _brute(dict.fromkeys(hops, 1)).items()}
    assert reach == expected

    priced = {}
    for s, d, p in EDGES:
        if s and d and s != d and p.isdigit():
            priced[(s, d)] = min(priced.get((s, d), 10**9), int(p))
    got = {(r.origin, r.destination): (r.total_cost, r.legs) for r in cheapest_connection_paths(fare_facts(raw)).collect()}
    assert got == _brute(priced)
    assert got[("A", "C")] == (200, 2) and got[("A", "D")] == (210, 1)
    assert all(a != b for a, b in itertools.chain(got, reach))
