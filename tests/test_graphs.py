"""Closure and clusters on small invented graphs, against brute force."""

from __future__ import annotations

from strongroom.operators.identity import identity_clusters, shared_identifier_pairs
from strongroom.plans.graph import transitive_closure
from strongroom.schemas import CUSTOMERS_RAW


def brute_closure(edges):
    nodes = {x for e in edges for x in e}
    out = {}
    for s in nodes:
        frontier, seen, hops = {s}, set(), 0
        while frontier:
            hops += 1
            nxt = {d for (a, d) in edges if a in frontier}
            for d in nxt:
                if (s, d) not in out:
                    out[(s, d)] = hops
            frontier = nxt - seen
            seen |= nxt
    return out


def test_closure_with_cycle_and_self_edge(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "e"), ("d", "f"), ("a", "f")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r.src, r.dst): r.hops for r in transitive_closure(df).collect()}
    assert got == brute_closure(edges)


def _customers(spark, rows):
    # invented identities: (id, ssn, phone)
    full = [(i, "f", "l", "e", p, s, None, None, None, None, None, None, None, None)
            for i, s, p in rows]
    return spark.createDataFrame(full, CUSTOMERS_RAW)


def test_clusters_follow_chains_and_hubs(spark):
    rows = [(1, "111-22-3333", "p1"), (2, "111223333", "p2"), (3, "999", "p2"), (4, None, "p4"),
            (5, "555-55-5555", "hub"), (6, None, "hub"), (7, None, "hub"), (8, "555555555", None),
            (9, "12", None), (10, "12", None)]
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in identity_clusters(_customers(spark, rows)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 4), 6: (5, 4), 7: (5, 4), 8: (5, 4)}
    pairs = {(r.customer_id_a, r.customer_id_b, r.shared)
             for r in shared_identifier_pairs(_customers(spark, rows)).collect()}
    assert (1, 2, "ssn") in pairs and (2, 3, "phone") in pairs and (9, 10, "ssn") not in pairs
    assert (5, 8, "ssn") in pairs and (6, 7, "phone") in pairs and len(pairs) == 2 + 3 + 1
