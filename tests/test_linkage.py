"""Traveller linkage against a brute-force union-find on built rows."""

from __future__ import annotations

import random

from starforge.plans.travellers import link_travellers, visit_frequency


def _brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for cicid, _, _ in rows:
        parent.setdefault(cicid, cicid)
    owners = {}
    for cicid, insnum, admnum in rows:
        keys = []
        if insnum is not None and insnum.isdigit():
            keys.append(("i", insnum))
        if admnum is not None:
            keys.append(("a", admnum))
        for k in keys:
            if k in owners:
                union(owners[k], cicid)
            else:
                owners[k] = cicid
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_linkage_matches_union_find(spark):
    rng = random.Random(7)
    rows = []
    for i in range(1, 400):
        insnum = rng.choice([None, None, "XM01", str(rng.randint(1, 60))])
        admnum = rng.choice([None, float(rng.randint(1, 300))])
        rows.append((float(i), insnum, admnum))
    # a chain that only closes transitively: 1000-1001 by insnum, 1001-1002 by admnum
    rows += [(1000.0, "9001", None), (1001.0, "9001", 77777.0), (1002.0, None, 77777.0)]
    rows += [(1001.0, None, None)]  # a repeated record id with nothing to link
    df = spark.createDataFrame(rows, "cicid double, insnum string, admnum double")
    got = {r["cicid"]: (r["traveller_id"], r["group_size"]) for r in link_travellers(df).collect()}
    assert got == _brute_force(rows)
    assert got[1002.0] == (1000.0, 3)


def test_visit_frequency(spark):
    linked = spark.createDataFrame(
        [(1.0, 1.0, 2), (2.0, 1.0, 2), (3.0, 3.0, 1), (4.0, 4.0, 1)],
        "cicid double, traveller_id double, group_size bigint",
    )
    got = sorted(tuple(r) for r in visit_frequency(linked).collect())
    assert got == [(1, 2, 2, 2 / 3), (2, 1, 2, 1 / 3)]
