"""Persons among contact rows: made-up hashes, long chains."""

import random

from eventworks.operators.components import connected_components
from eventworks.plans.contacts import merge_contacts


def test_rows_linked_through_others(spark):
    rows = [(1, "a", "x"), (2, "b", "x"), (3, "b", "y"), (4, None, "z"), (5, None, "w"), (6, "", "v"), (7, "", None), (8, "x", "a")]
    got = merge_contacts(spark.createDataFrame(rows, "row_id long, pri_phone_md5 string, id_code_md5 string"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)] + [(i, i, 1) for i in range(4, 9)]


def test_components_of_chains_and_stars(spark):
    names = list(range(1000))
    random.Random(3).shuffle(names)
    links = [(names[i], names[i + 1]) for i in range(399)] + [(i, i + 1) for i in range(2000, 2300)] + [(3000, 3000 + i) for i in range(50)] + [(5, 5)]
    root = {}

    def find(v):
        while root.setdefault(v, v) != v:
            v = root[v]
        return v

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {v: find(v) for v in root if v in got} and set(root) - set(got) <= {5}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
