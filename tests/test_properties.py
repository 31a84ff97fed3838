import random
from collections import Counter
from itertools import combinations

from deedflow.operators.properties import same_property_links

COLUMNS = "transfer_id bigint, town string, address string, year_built bigint, living_area bigint, location string"
KINDS = {"St": ["St", "Street", "St."], "Ave": ["Ave", "Avenue", "AVE."], "Rd": ["Rd", "Road"]}
STREETS = ["Falcon Meadow", "Côte Verte", "Badger Inlet", "Yellowwood Ditch", "Magnolia Dell", "Old Mill"]


def written(rng, number, street, kind, unit):
    """An address as some clerk may write it: slips, other short forms, other order."""
    if rng.random() < 0.1:
        at = rng.randrange(1, len(street) - 1)
        street = rng.choice([street[:at] + street[at + 1 :], street[:at] + street[at] + street[at:], street[:at] + "x" + street[at + 1 :],
                             street[:at] + street[at + 1] + street[at] + street[at + 2 :]])
    kind = "" if rng.random() < 0.03 else " " + rng.choice(KINDS[kind])
    address = f"{number} {street}{kind}"
    if unit:
        address = rng.choice([f"{address}, Unit {unit}", f"{address} #{unit}", f"{address} Apt. {unit[:-1]}-{unit[-1]}", f"Unit {unit}, {address}"])
    address = rng.choice([str, str.upper, str.lower, lambda a: f" {a.replace(' ', '  ')}", lambda a: a.replace("ô", "o")])(address)
    return address


def made_up(seed):
    """Transfers with the property that each one is of; one house has most of the units."""
    rng, rows = random.Random(seed), []
    homes = {(rng.choice(["Ashby", "Elm Corner"]), rng.randint(1, 150), rng.choice(STREETS), rng.choice(list(KINDS)), rng.choice(["", "", "3B"])) for _ in range(900)}
    homes |= {("Ashby", 600, STREETS[0], "St", f"{i}A") for i in range(200)}
    for home in sorted(homes):
        year, area = rng.randint(1800, 2000), rng.randint(50, 400) * 10
        lon, lat = rng.uniform(-73, -72), rng.uniform(41, 42)
        for _ in range(rng.randint(1, 4)):
            town = rng.choice([home[0], home[0].upper(), f" {home[0]} "])
            rows.append((home, (town, written(rng, *home[1:]), rng.choice([year] * 9 + [None]), rng.choice([area, area + 10, None]),
                                rng.choice([f"POINT ({lon + rng.random() / 1e4:.5f} {lat:.5f})", None]))))
    rng.shuffle(rows)
    return [home for home, _ in rows], [(i, *row) for i, (_, row) in enumerate(rows)]


def pairs(groups):
    found = {}
    for i, group in enumerate(groups):
        found.setdefault(group, []).append(i)
    return {pair for some in found.values() for pair in combinations(some, 2)}


def test_altered_addresses_are_linked(spark):
    homes, rows = made_up(7)
    found = {r.transfer_id: r for r in same_property_links(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()}
    groups = [found[i].property_id for i in range(len(rows))]
    linked, true = pairs(groups), pairs(homes)
    assert len(linked & true) >= 0.98 * len(linked) and len(linked & true) >= 0.95 * len(true)
    assert all(homes[a][:2] == homes[b][:2] and homes[a][4] == homes[b][4] for a, b in linked)  # never another town, number or unit
    sizes = Counter(groups)
    assert all(found[i].transfers == sizes[g] and g == min(j for j, h in enumerate(groups) if h == g) for i, g in enumerate(groups[:200]))


def test_incomplete_addresses_stay_alone(spark):
    places = [(None, "1 Elm St"), ("A", None), ("A", ""), (" ", "1 Elm St"), ("A", "Elm St"), ("A", "Elm St"), ("A", "12"), ("A", "12"), ("A", "Unit 3"), ("A", "Unit 3")]
    rows = [(i, town, address, None, None, None) for i, (town, address) in enumerate(places)]
    assert {tuple(r) for r in same_property_links(spark.createDataFrame(rows, COLUMNS)).collect()} == {(i, i, 1) for i in range(len(rows))}
    assert same_property_links(spark.createDataFrame([], COLUMNS)).count() == 0
