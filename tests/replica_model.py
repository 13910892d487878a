"""A sequential model of the replica rules: one key at a time, one operation
at a time, exactly as the rules are written.  Used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

EPOCH = dt.datetime(1970, 1, 1)


def t(ts):
    return ts if ts is not None else EPOCH


def order(r):
    return (r["op_id"], t(r["ts"]), r["op"], (0, "") if r["grade"] is None else (1, r["grade"]))


def is_mutation(r):
    return r["op"] == "DELETE" or (r["op"] == "SET" and r["grade"] not in (None, ""))


def by_key(ops):
    out = defaultdict(list)
    for r in ops:
        out[(r["sid"], r["course"])].append(r)
    for k in out:
        out[k].sort(key=order)
    return out


def roster_dict(rows):
    return {(r["sid"], r["course"]): (r["grade"], r["ts"]) for r in rows}


def apply(roster, ops, mode="upsert"):
    state = dict(roster)
    for key, rs in by_key([r for r in ops if is_mutation(r)]).items():
        for r in rs:
            if r["op"] == "SET":
                if mode == "insert_only" and key in state:
                    continue
                state[key] = (r["grade"], r["ts"])
            else:
                state.pop(key, None)
    return state


def reads(roster, ops, mode="upsert"):
    out = []
    for key, rs in by_key([r for r in ops if is_mutation(r) or r["op"] == "GET"]).items():
        cur = roster.get(key)
        for r in rs:
            if r["op"] == "GET":
                out.append((key[0], key[1], r["op_id"], r["ts"], cur[0] if cur else None))
            elif r["op"] == "SET":
                if mode == "insert_only" and cur is not None:
                    continue
                cur = (r["grade"], r["ts"])
            else:
                cur = None
    return out


def lww(roster, ops):
    """Returns (final state, applied operations in order per key)."""
    state = dict(roster)
    applied = defaultdict(list)
    for key, rs in by_key([r for r in ops if is_mutation(r)]).items():
        for r in rs:
            cur = state.get(key)
            if r["op"] == "SET":
                if cur is None or t(cur[1]) < t(r["ts"]):
                    state[key] = (r["grade"], r["ts"])
                    applied[key].append(r)
            elif cur is not None and t(cur[1]) < t(r["ts"]):
                del state[key]
                applied[key].append(r)
    return state, applied


def source_wins(roster, ops, merge_ts):
    state = dict(roster)
    for key, rs in by_key([r for r in ops if is_mutation(r)]).items():
        for r in rs:
            cur = state.get(key)
            if r["op"] == "SET":
                if cur is None or cur[1] is None or cur[1] < t(r["ts"]) or cur[0] != r["grade"]:
                    state[key] = (r["grade"], merge_ts)
            else:
                state.pop(key, None)
    return state


def tombstones(roster, ops):
    best = {}
    for key, (g, ts) in roster.items():
        best[key] = ((t(ts), 2, (0, "") if g is None else (1, g)), (g, ts, False))
    for r in ops:
        if not is_mutation(r):
            continue
        key = (r["sid"], r["course"])
        if r["op"] == "DELETE":
            cand = ((t(r["ts"]), 1, (0, "")), (None, r["ts"], True))
        else:
            cand = ((t(r["ts"]), 0, (1, r["grade"])), (r["grade"], r["ts"], False))
        if key not in best or cand[0] > best[key][0]:
            best[key] = cand
    return {k: v[1] for k, v in best.items()}
