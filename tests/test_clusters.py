"""Connected components on long chains and random links."""

from __future__ import annotations

import random

from contact_quality.operators.clusters import _to_roots, connected_components


def test_pointers_are_followed_to_their_end(spark):
    pointers = [(x, max(x - 1, 0)) for x in range(40)] + [(x, max(x - 2, 50)) for x in range(50, 60)]
    found = {r.person_id: r.up for r in _to_roots(spark.createDataFrame(pointers, "person_id long, up long")).collect()}
    assert found == {x: 0 if x < 50 else 50 for x, _ in pointers}


def test_random_links_and_a_chain(spark):
    chance = random.Random(5)
    order = chance.sample(range(100), 60)  # a chain whose ids are in no order
    links = [(x, f"c{at + more}") for at, x in enumerate(order) for more in (0, 1)]
    links += [(chance.randint(100, 299), f"r{chance.randint(0, 120)}") for _ in range(200)] + [(5, None), (250, None)]
    label = {x: x for x in range(300)}
    for _ in label:
        least = {}
        for x, key in links:
            least[key] = min(least.get(key, x), label[x])
        label |= {x: min(label[x], *(least[key] for y, key in links if y == x and key)) for x, key in links if key}
    nodes = spark.createDataFrame([(x,) for x in label], "person_id long")
    rows = connected_components(nodes, spark.createDataFrame(links, "person_id long, key string")).collect()
    assert len(rows) == 300 and {r.person_id: r.label for r in rows} == label
