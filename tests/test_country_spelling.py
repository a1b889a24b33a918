"""Misspelt country names find their label, and different countries stay apart."""

from __future__ import annotations

import random

from starforge.plans.climate import align_country_names, misspelt_pairs

# Invented countries; some differ by two letters only.
COUNTRIES = ["Mibelia", "Mobelian Isles", "Tarvonia", "Tarkovia", "Quessland", "Ostrana", "Velmark", "Norrheim", "Sandoria", "Pellucia", "Karst", "Karsk", "Ume"]


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_pairs_match_all_comparisons(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("ABC") for _ in range(draw.randint(0, 11)))
    names, labels = {word() for _ in range(80)}, {word() for _ in range(80)}
    allowed = lambda w: 2 if len(w) >= 9 else 1 if len(w) >= 5 else 0
    expected = set()
    for name in names:
        near = [(d, label) for label in labels if (name or label) and (d := _edits(name, label)) <= min(allowed(name), allowed(label))]
        expected |= {(name, label) for d, label in near if d == min(near)[0]}
    found = misspelt_pairs(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(n,) for n in labels], "label string"))
    assert {tuple(r) for r in found.collect() if any(r)} == expected


def test_planted_misspellings(spark):
    draw = random.Random(2)
    labels = spark.createDataFrame([(i, c.upper()) for i, c in enumerate(COUNTRIES)], "code int, label string")
    planted = {}
    for i, country in enumerate(COUNTRIES[:10]):
        at = draw.randrange(1, len(country))
        planted[country[:at] + draw.choice(["", "x", country[at] + "x"]) + country[at + 1 :]] = i
    names = [*planted, "Karst", "Karsk", "Uma", "Atlantis", None]
    found = align_country_names(labels, spark.createDataFrame([(n,) for n in names], "country string")).collect()
    by_spelling = {(r.temperature_country, int(r.origin_country_code)) for r in found if r.match == "spelling"}
    assert by_spelling == set(planted.items())  # precision and recall are 1
    assert {r.temperature_country for r in found if r.match is None} == {"Uma", "Atlantis", None}
