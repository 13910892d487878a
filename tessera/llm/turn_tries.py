"""The tree of all prefixes that conversations share, and what sharing them saves.

A node stands for a sequence of turns with which conversations start.
Conversations become paths of turn digests; equal paths are counted as one,
sorted and cut into shards.  A task packs the paths of its shard into a
double-array trie over dense turn numbers, in which the child for turn ``t``
of node ``s`` stands at ``BASE[s] + t`` and names ``s`` in ``CHECK``, and walks
all paths through it.  All figures of a node are sums or minima over its
paths, so the upper nodes that several shards hold are merged afterwards.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.operators.ranges import in_ranges

# A turn in a path: the MD5 digest of its role and text, and its number of words.
TURN_BYTES = 20
# Places tried at a time for the children of a node.
PLACES = 1 << 16


class DoubleArray(NamedTuple):
    base: np.ndarray
    check: np.ndarray


def grown(values: np.ndarray, size: int, fill) -> np.ndarray:
    return values if size <= len(values) else np.concatenate((values, np.full(max(size, 2 * len(values)) - len(values), fill)))


def pack_trie(ids: np.ndarray, first: np.ndarray) -> DoubleArray:
    """Pack sorted distinct paths; path ``i`` has the turns ``ids[first[i]:first[i + 1]]``.  The root is at place 0."""
    base, check = np.zeros(1024, np.int64), np.full(1024, -1)
    check[0], low, top = 0, 1, 1
    active, state, depth = np.arange(len(first) - 1), np.zeros(len(first) - 1, np.int64), 0
    while len(active := active[np.diff(first)[active] > depth]):
        turn, above = ids[first[active] + depth], state[active]
        new = np.ones(len(active), dtype=bool)
        new[1:] = (turn[1:] != turn[:-1]) | (above[1:] != above[:-1])
        child, parent = turn[new], above[new]
        begin = np.flatnonzero(np.diff(parent, prepend=-1))
        many = np.diff(np.append(begin, len(parent)))
        place = np.empty(len(child), np.int64)
        for a, n in zip(begin[many > 1].tolist(), many[many > 1].tolist()):
            offset = np.sort(child[a:a + n]) - child[a:a + n].min()
            width, at = max(1, PLACES // n), low
            while True:
                check = grown(check, at + width + int(offset[-1]) + 1, -1)
                free = at + np.flatnonzero(check[at:at + width] < 0)
                fits = (check[free[:, None] + offset] < 0).all(axis=1)
                if fits.any():
                    break
                at += width
            place[a:a + n] = child[a:a + n] - child[a:a + n].min() + free[fits.argmax()]
            check[place[a:a + n]] = parent[a]
            top = max(top, int(place[a:a + n].max()) + 1)
        # An only child fits anywhere, so these fill the gaps.
        single = begin[many == 1]
        if len(single):
            check = grown(check, top + len(single), -1)
            free = low + np.flatnonzero(check[low:top + len(single)] < 0)[:len(single)]
            place[single], check[free] = free, parent[single]
            low, top = int(free[-1]) + 1, max(top, int(free[-1]) + 1)
        base = grown(base, len(check), 0)
        base[parent[begin]] = place[begin] - child[begin]
        state[active] = place[np.cumsum(new) - 1]
        depth += 1
    return DoubleArray(base, check)


def walk(trie: DoubleArray, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The nodes of all paths in a row, each path from the root on."""
    size = np.diff(first)
    nodes = np.zeros(len(ids) + len(size), np.int64)
    begin = first[:-1] + np.arange(len(size))
    active, depth = np.arange(len(size)), 0
    while len(active := active[size[active] > depth]):
        above = nodes[begin[active] + depth]
        at = trie.base[above] + ids[first[active] + depth]
        if (trie.check[at] != above).any():
            raise ValueError("a path is missing from its trie")
        depth += 1
        nodes[begin[active] + depth] = at
    return nodes


def shared_turns(a: bytes | None, b: bytes) -> int:
    """Turns with which both paths start; -1 without a first path."""
    if a is None:
        return -1
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    return (int(differ[0]) if len(differ) else n) // TURN_BYTES


def prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """Names of the nodes of a path from the root to ``depth``."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for i in range(depth):
        digest.update(path[i * TURN_BYTES:(i + 1) * TURN_BYTES])
        keys.append(digest.digest())
    return keys[:depth + 1]


NODE_SCHEMA = ("key binary, parent_key binary, parent_conv_id long, depth long, conv_id long, n_convs long, n_children long, "
               "n_leaves long, saved_tokens long, ends binary")


def shard_nodes(paths: pa.Table, border: pa.Table) -> pa.Table:
    """All nodes of a shard; those that reach into another shard have a ``key`` and this shard's part of their figures."""
    paths = paths.take(pc.sort_indices(paths["path"].combine_chunks()))
    own = paths["path"].to_pylist()
    before, after = (border[c][0].as_py() for c in ("before", "after"))
    size = np.array([len(p) // TURN_BYTES for p in own])
    first = np.concatenate(([0], np.cumsum(size)))
    turns = np.frombuffer(b"".join(own), np.uint8).reshape(-1, TURN_BYTES)
    # Numbers in the order of depth, so that the children of a node lie close together.
    level = np.argsort(np.arange(len(turns)) - np.repeat(first[:-1], size), kind="stable")
    ids = np.empty(len(turns), np.int64)
    ids[level] = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(TURN_BYTES), len(turns), [None, pa.py_buffer(turns[level].tobytes())]).dictionary_encode().indices.to_numpy()
    nodes = walk(pack_trie(ids, first), ids, first)

    begin = first[:-1] + np.arange(len(size))
    path = np.repeat(np.arange(len(size)), size + 1)
    depth = np.arange(len(nodes)) - begin[path]
    words = np.zeros(len(nodes), np.int64)
    words[depth > 0] = np.ascontiguousarray(turns[:, 16:]).view(">u4").ravel()
    # A node belongs to the first path that has it, which may be in an earlier shard.
    known, found, node = np.unique(nodes, return_index=True, return_inverse=True)
    new = np.zeros(len(nodes), dtype=bool)
    new[found] = True
    new[:shared_turns(before, own[0]) + 1] = False

    def total(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(known), np.int64)
        np.add.at(out, node, values)
        return out

    def from_here(values: np.ndarray) -> np.ndarray:
        """Sums over the rest of each path."""
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[begin + size + 1][path] - sums[:-1]

    count = paths["n_convs"].to_numpy()[path]
    least = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(least, node, paths["conv_id"].to_numpy()[path])
    leaf = np.array([after is None or not after.startswith(own[-1]) if b is None else not b.startswith(a) for a, b in zip(own, [*own[1:], None])])
    children = np.zeros(len(known), np.int64)
    np.add.at(children, node[np.flatnonzero(new & (depth > 0)) - 1], 1)
    keys = np.full(len(known), None)
    for other, i in ((before, 0), (after, -1)):
        for at, key in enumerate(prefix_keys(own[i], shared_turns(other, own[i]))):
            keys[node[begin[i] + at]] = key
    parent = np.where(depth[found] > 0, node[found - 1], -1)
    ends = np.full(len(known), -1)
    ends[node[begin + size]] = np.arange(len(size))
    inner = keys[parent]
    inner[parent < 0] = None
    return pa.table([
        pa.array(keys, pa.binary()), pa.array(inner, pa.binary()), pa.array(least[parent], mask=parent < 0), pa.array(depth[found]),
        pa.array(least), pa.array(total(count)), pa.array(children), pa.array(total(leaf[path])),
        pa.array(total(count * from_here(words) - from_here(words * new))),
        paths["ends"].combine_chunks().take(pa.array(ends, mask=ends < 0)).cast(pa.binary())], names=[c.split()[0] for c in NODE_SCHEMA.split(", ")])


def joined_ids(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of each group, joined by commas: ``(ends, ends_sha256)``.

    The ids of a large group are joined by several tasks, and one then reads these pieces in a row.
    """
    pieces = in_ranges(members, ["ends"], ["conv_id"]).groupBy("ends", "_range").agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches):
        own = state = None
        for batch in batches:
            done = []
            for key, ids in zip(batch["ends"].to_pylist(), batch["ids"].to_pylist()):
                if key == own:
                    state.update(b",")
                else:
                    done += [(own, state.hexdigest())] if own else []
                    own, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield told(done)
        yield told([(own, state.hexdigest())] if own else [])

    def told(done):
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                          names=["ends", "ends_sha256"])

    return pieces.repartition("ends").sortWithinPartitions("ends", "_range").mapInArrow(digest, "ends binary, ends_sha256 string")


def turns_in_order(rows: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` from rows ``(conv_id, turn, role, text)``, with ``turns`` as structs of role and text.

    Turns are ordered by ``turn``, nulls first, then by role and text; a null
    role or text is empty.  Rows without a ``conv_id`` are left out.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """All nodes of the tree of shared prefixes of ``conversations (conv_id, turns)``.

    See :func:`turns_in_order` for ``turns``; an empty array is a
    conversation that ends at the root.  ``conv_id`` is unique.  Returns per
    node: ``conv_id`` (its smallest member), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` below or at
    it, ``saved_tokens`` (words of repeated turns below or at it, all but the
    first copy) and ``ends_sha256`` of the ids of conversations that end there.
    """
    turn = lambda t: F.concat(F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary")),
                              F.lpad(F.hex(F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0"))
    path = F.unhex(F.array_join(F.transform("turns", turn), ""))
    members = stored(conversations.select(F.col("conv_id").cast("long"), path.alias("path")).withColumn("ends", F.unhex(F.md5("path"))), "turn-paths")
    paths = in_ranges(members.groupBy("path", "ends").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), ["path"], [])
    # One row per shard.
    order = Window.orderBy("_range")
    borders = paths.groupBy("_range").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "_range", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    nodes = stored(paths.groupBy("_range").cogroup(borders.groupBy("_range")).applyInArrow(shard_nodes, NODE_SCHEMA), "turn-nodes")

    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    upper = nodes.where("key is not null").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in figures), F.max("ends").alias("ends"))
    upper = stored(upper, "upper-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *figures, "ends"]
    below = nodes.where("key is null and parent_key is not null").drop("key", "parent_conv_id").unionByName(upper.drop("key"))
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    every = (nodes.where("key is null and parent_key is null").select(columns)
             .unionByName(below.join(parents, "parent_key", "left").select(columns)))
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return every.join(joined_ids(members.select("ends", "conv_id")), "ends", "left").select(
        *columns[:-1], F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
