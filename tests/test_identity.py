"""Handset groups against a direct union-find; identifiers are made up for the test."""

import random

from adcohort.operators.identity import identity_components


def direct(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for oaid, _, _ in rows:
        parent.setdefault(oaid, oaid)
    by_ident = {}
    for oaid, imei, androidid in rows:
        for ident in ((f"i:{imei}" if imei and imei.strip() else None),
                      (f"a:{androidid}" if androidid and androidid.strip() else None)):
            if ident:
                by_ident.setdefault(ident, []).append(oaid)
    for members in by_ident.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for oaid in parent:
        groups.setdefault(find(oaid), []).append(oaid)
    return {o: (min(g), len(g)) for g in groups.values() for o in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    rows = []
    for n in range(300):
        oaid = f"o{rng.randint(0, 150):03d}"
        imei = rng.choice(["", " ", None, f"im{rng.randint(0, 60)}"])
        androidid = rng.choice([None, "", f"an{rng.randint(0, 80)}"])
        rows.append((oaid, imei, androidid))
    events = spark.createDataFrame(
        [(1, o, i, a) for o, i, a in rows], "os int, oaid string, imei string, androidid string")
    got = {r["oaid"]: (r["component"], r["size"]) for r in identity_components(events).collect()}
    assert got == direct(rows)
