import random

from cohortrank.functions.components import connected_components
from cohortrank.operators import linkage


def test_long_chain_is_one_component(spark):
    nodes = list(range(200))
    random.Random(1).shuffle(nodes)
    edges = spark.createDataFrame([*zip(nodes, nodes[1:]), (500, 501), (501, 500), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_registrations_linked_over_a_chain(spark):
    # Made-up contacts: each registration shares an address or a telephone with the next.
    rows = [(i, f"name{(i + 1) // 2}", f"m{i // 2}@mail.test", f"t{(i + 1) // 2}") for i in range(40)] + [(99, "other", None, None)]
    students = spark.createDataFrame(rows, "index_no long, name string, email string, telephone string")
    got = linkage.duplicate_candidates(students).collect()
    assert {r.index_no for r in got} == set(range(40)) and {(r.cluster_id, r.size) for r in got} == {(0, 40)}
