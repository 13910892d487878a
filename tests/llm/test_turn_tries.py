"""The tree of shared prefixes against a dictionary of all prefixes.  All conversations here are made up."""

import hashlib
import random

import numpy as np

from tessera.llm.turn_tries import pack_trie, prefix_nodes, turns_in_order, walk


def expected(convs):
    members, ends = {}, {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        inner = [below(c) for c in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        return (sum(i[0] for i in inner) or 1, own + sum(i[1] for i in inner))

    return sorted((min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(children.get(node, [])), *below(node),
                   hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()) for node, of in members.items())


def order(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0], r[1]))


def conversations(seed, count):
    rnd = random.Random(seed)
    say = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("user", "go on"), ("assistant", "go on")]
    return {i * 3 + 1: [rnd.choice(say) for _ in range(rnd.choice((0, 1, 2, 3, 5, 9)))] for i in range(count)}


def test_double_array_holds_all_paths():
    rnd = random.Random(5)
    paths = sorted({tuple(rnd.choices(range(rnd.choice((2, 300))), k=rnd.randrange(7))) for _ in range(3000)})
    ids, first = np.array([t for p in paths for t in p]), np.cumsum([0, *map(len, paths)])
    nodes = walk(pack_trie(ids, first), ids, first).tolist()
    begin = [a + i for i, a in enumerate(first.tolist())]
    name = {}
    for i, path in enumerate(paths):
        for d in range(len(path) + 1):
            assert name.setdefault(nodes[begin[i] + d], path[:d]) == path[:d]
    assert len(name) == len({p[:d] for p in paths for d in range(len(p) + 1)})


def test_tree_over_many_shards(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for seed, count in ((1, 400), (2, 9)):
            convs = conversations(seed, count)
            df = spark.createDataFrame([(c, turns, 1) for c, turns in convs.items()], "conv_id long, turns array<struct<role: string, text: string>>, depth int")
            assert order(prefix_nodes(df).collect()) == expected(convs)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a b"), (2, 0, "user", "a b"), (2, 0, "user", "a b"), (3, 1, "x", "b"), (3, 1, "x", "a"), (None, 0, "user", "lost"),
            (4, 0, "", None), *((5, i, "user", "again") for i in range(300))]
    df = spark.createDataFrame([(*r, "k") for r in rows], "conv_id long, turn long, role string, text string, key string")
    want = {1: [("", ""), ("user", "a b")], 2: [("user", "a b")] * 2, 3: [("x", "a"), ("x", "b")], 4: [("", "")], 5: [("user", "again")] * 300}
    assert order(prefix_nodes(turns_in_order(df)).collect()) == expected(want)
    assert prefix_nodes(turns_in_order(df.limit(0))).collect() == []
