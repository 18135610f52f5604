import random

from fitserve.llm.components import components


def by_hand(links):
    group = {node: node for link in links for node in link}

    def root(node):
        while group[node] != node:
            node = group[node]
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        group[high] = low
    return {node: root(node) for node in group}


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(190)]
    links += [(1000 + i, 1001 + i) for i in range(40)] + [(2000, 2001 + i) for i in range(50)]
    links = [(a, b) for a, b in links if a != b]
    given = links + [(5, 5), (None, 7), (8, None)]
    rows = components(spark.createDataFrame(given, "a long, b long")).collect()
    assert len(rows) == len(by_hand(links))
    assert {row.node: row.component for row in rows} == by_hand(links)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
