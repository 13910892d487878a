"""Which hashes occur in several groups of documents.

Documents are dealt into groups of a few megabytes.  Each group sends its
distinct hashes, sorted and packed into one binary value per hash range;
each range answers every group with, for each of its hashes in order, the
number of groups that hold it.  A group can compute its sorted hashes again,
so neither positions nor identifiers travel.  A hash held by very many
documents is sent once per group, so no range outgrows a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 4 << 20
RANGE_ITEMS = 1 << 20
ITEM_SCHEMA = "part long, range int, items binary"
REPLY_SCHEMA = "part long, range int, seen binary"
REPLY_FIELDS = [("part", pa.int64()), ("range", pa.int32()), ("seen", pa.binary())]


def deal(docs: DataFrame, *keys: str) -> tuple[DataFrame, int]:
    """Add the group number ``part`` to ``docs``, and return the bits of a hash that name its range.

    Both follow from the total size of the texts, so a group and a range
    stay as small on a large corpus as on a small one.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / GROUP_BYTES))
    bits = max(8, math.ceil(math.log2(max(1, size / 6 / RANGE_ITEMS))))
    return docs.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts))), bits


def shorten(hashes: np.ndarray, bits: int, width: int) -> np.ndarray:
    """Clear what follows the range and the next ``width`` bytes of each hash.

    Enough for estimates: hashes of one range collide equally rarely whatever
    the size of the corpus.
    """
    return hashes >> np.uint64(64 - bits - 8 * width) << np.uint64(64 - bits - 8 * width)


def pack_items(part: int, items: np.ndarray, bits: int, width: int | None = None) -> pa.Table:
    """One row per hash range; ``items`` are sorted and distinct.

    The range holds the leading bits of its hashes, so only the other bytes
    are written (all, or ``width`` of hashes shortened to that), one byte
    place after the other, which compresses better.
    """
    width = width or math.ceil((64 - bits) / 8)
    ranges = (items >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(ranges, prepend=-1))
    places = (items << np.uint64(bits) >> np.uint64(64 - 8 * width)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    blobs = [places[a:b].T.tobytes() for a, b in zip(cuts, [*cuts[1:], len(items)])]
    return pa.table([pa.array([part] * len(cuts), pa.int64()), pa.array(ranges[cuts], pa.int32()),
                     pa.array(blobs, pa.binary())], names=["part", "range", "items"])


def _places(blob: bytes, width: int) -> np.ndarray:
    """Numbers from their byte places."""
    places = np.frombuffer(blob, np.uint8).reshape(width, -1)
    out = np.zeros((places.shape[1], 8), np.uint8)
    out[:, :width] = places.T
    return out.view("<u8").ravel()


def count_groups(items: DataFrame, bits: int, width: int | None = None) -> DataFrame:
    """Answer every row of packed ``items`` with the number of groups that hold each hash."""
    width = width or math.ceil((64 - bits) / 8)

    def answer(table: pa.Table) -> pa.Table:
        held = [_places(x.as_py(), width) for x in table["items"]]
        _, where, counts = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        seen = np.minimum(counts, 65535).astype("<u2")[where.ravel()]
        cuts = np.cumsum([0, *map(len, held)])
        blobs = [seen[a:b].view(np.uint8).reshape(-1, 2).T.tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.table([table["part"], table["range"], pa.array(blobs, pa.binary())], names=["part", "range", "seen"])

    return items.groupBy("range").applyInArrow(answer, REPLY_SCHEMA)


def unpack_replies(table: pa.Table) -> np.ndarray:
    """The counts of a group's sorted hashes, from its answers in any order."""
    rows = sorted(zip(table["range"].to_pylist(), table["seen"].to_pylist()))
    return np.concatenate([np.zeros(0, np.int64), *(_places(blob, 2).astype(np.int64) for _, blob in rows)])
