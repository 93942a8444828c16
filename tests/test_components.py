"""Connected groups equal a union-find over the same edges."""

import random
import re

from routebook.operators.components import bipartite_components
from routebook.operators.rules import materialize


def union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for left, right in edges:
        a, b = find(("l", left)), find(("r", right))
        if a != b:
            parent[a] = b
    members = {}
    for left, _ in edges:
        members.setdefault(find(("l", left)), set()).add(left)
    return {left: min(ms) for ms in members.values() for left in ms}


def test_components_match_union_find_on_random_graph(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(200), f"k{rng.randrange(150)}") for _ in range(260)]
    # a long chain: 0-a0-1-a1-2-...-40
    edges += [(1000 + i, f"chain{i}") for i in range(40)] + [(1001 + i, f"chain{i}") for i in range(40)]
    df = spark.createDataFrame(edges, "node long, link string")
    left, right = bipartite_components(df, "node", "link")
    got = {r["node"]: r["group_id"] for r in left.collect()}
    assert got == union_find_groups(edges)
    right_groups = {r["link"]: r["group_id"] for r in right.collect()}
    assert right_groups["chain0"] == 1000 and right_groups["chain39"] == 1000


def test_a_chain_of_stored_steps_keeps_its_real_size(spark, capsys):
    rows = spark.range(20).toDF("id")
    for _ in range(6):
        rows = materialize(rows.join(rows, "id"))
    rows.explain("cost")
    sizes = re.findall(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)
    assert rows.count() == 20 and sizes
    assert all(re.fullmatch(r"[\d.]+ (B|KiB)", size) for size in sizes), sizes
