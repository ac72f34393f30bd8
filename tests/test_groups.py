from collections import defaultdict

from pyspark.sql import functions as F

from ontograde.operators.groups import connected_components, link_through


def components(edges):
    """Plain breadth-first components: node -> smallest node of its component."""
    near = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    found = {}
    for start in sorted(near):
        todo = [] if start in found else [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(near[node])
    return found


def grouped(edges):
    return {r.node: r.group_id for r in connected_components(edges).collect()}


def test_a_chain_of_five_hundred_forms_one_group(spark):
    chain = spark.range(499).select(F.col("id").alias("node"), (F.col("id") + 1).alias("link"))
    assert grouped(chain) == {i: 0 for i in range(500)}


def test_shuffled_chains_stars_and_odd_edges_match_a_plain_search(spark):
    edges = [((i * 37) % 101, ((i + 1) * 37) % 101) for i in range(60)]
    edges += [(500, 500 + i) for i in range(1, 40)] + [(700, 700), (None, 3), (800, 801), (800, 801)]
    assert grouped(spark.createDataFrame(edges, "node long, link long")) == components(edges)


def test_no_edges_give_no_groups(spark):
    assert grouped(spark.createDataFrame([], "node string, link string")) == {}


def test_members_of_a_group_are_linked_to_its_smallest(spark):
    rows = spark.createDataFrame([("b", 1), ("a", 1), ("c", 1), ("d", 2)], "node string, via int")
    assert {tuple(r) for r in link_through(rows).collect()} == {
        ("b", "a"), ("a", "a"), ("c", "a"), ("d", "d")}
