"""Files of token ids, compressed with a range asymmetric numeral system.

All blocks share one static table of id frequencies, counted over the whole
corpus.  A block holds the ids of whole documents, coded by ``LANES``
interleaved states that move in step, so coding is a sequence of array
operations.  Blocks are independent: the index gives each block's place in
its file and the number of ids before it, and each carries its checksum, so
any number of tasks can decode a file.

A block is, little-endian: ``BLOCK`` header (documents, ids, words of code,
CRC-32 of what follows), document ids as int64, document lengths as uint32,
lane states as uint64, and the code as uint32.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import filesystem, new_folder, output_stream
from tessera.llm.tokens import Encoder, tokenizer_file
from tessera.llm.words import slices
from tessera.plans.tables import table

LANES = 2048
BLOCK_IDS = 1 << 19
PRECISION = 22
LOW = 1 << 31
BLOCK = "<IIII"
INDEX_SCHEMA = "file string, at long, size long, first_doc long, run int, block int, docs long, ids long"


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Scale counts to a sum of ``2 ** PRECISION``, at least 1 for each id that occurs."""
    total, room = max(1, int(counts.sum())), 1 << PRECISION
    scaled = np.where(counts > 0, np.maximum(1, np.floor(counts / total * (room - np.count_nonzero(counts)))), 0).astype(np.int64)
    scaled[int(scaled.argmax())] += room - int(scaled.sum())
    return scaled


def encode_ids(ids: np.ndarray, table_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lane states and code words of ``ids``; lane ``j`` has ids ``j``, ``j + LANES`` and so on."""
    u = np.uint64
    below = np.cumsum(table_) - table_
    freq, start = table_[ids].astype(u), below[ids].astype(u)
    state = np.full(LANES, LOW, dtype=u)
    words = []
    for a in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        f, s = freq[a:a + LANES], start[a:a + LANES]
        x = state[:len(f)]
        full = x >= f << u(63 - PRECISION)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> u(32), x)
        whole = x // f
        state[:len(f)] = (whole << u(PRECISION)) + (x - whole * f) + s
    return state, np.concatenate([np.zeros(0, np.uint32), *words[::-1]])


def decode_ids(state: np.ndarray, words: np.ndarray, n: int, table_: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block; ``symbols`` maps every slot of the table to its id."""
    u = np.uint64
    below = (np.cumsum(table_) - table_).astype(u)
    freq = table_.astype(u)
    state, at = state.copy(), 0
    out = np.empty(n, dtype=np.uint32)
    for a in range(0, n, LANES):
        x = state[:min(LANES, n - a)]
        slot = x & u((1 << PRECISION) - 1)
        ids = symbols[slot]
        out[a:a + LANES] = ids
        x = freq[ids] * (x >> u(PRECISION)) + slot - below[ids]
        empty = np.flatnonzero(x < LOW)
        x[empty] = (x[empty] << u(32)) | words[at:at + len(empty)]
        at += len(empty)
        state[:len(x)] = x
    return out


def pack_block(docs: np.ndarray, sizes: np.ndarray, ids: np.ndarray, table_: np.ndarray) -> bytes:
    state, words = encode_ids(ids, table_)
    body = b"".join((docs.astype("<i8").tobytes(), sizes.astype("<u4").tobytes(), state.astype("<u8").tobytes(), words.astype("<u4").tobytes()))
    return struct.pack(BLOCK, len(docs), len(ids), len(words), zlib.crc32(body)) + body


def unpack_block(data: bytes, table_: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their lengths and all token ids of a block."""
    docs, n, words, check = struct.unpack_from(BLOCK, data)
    if zlib.crc32(memoryview(data)[struct.calcsize(BLOCK):]) != check:
        raise ValueError("a block of token ids is damaged")
    at, parts = struct.calcsize(BLOCK), []
    for kind, count in (("<i8", docs), ("<u4", docs), ("<u8", LANES), ("<u4", words)):
        parts.append(np.frombuffer(data, kind, count, at))
        at += parts[-1].nbytes
    return parts[0], parts[1], decode_ids(parts[2], parts[3], n, table_, symbols)


def write_token_files(docs: DataFrame, definition: str, folder: str) -> None:
    """Tokenize ``docs (doc_id, text)`` and write them to ``folder`` in ascending ``doc_id`` order.

    Names of files sort like the documents in them.  ``folder/index`` lists
    the blocks and ``folder/frequencies`` holds the shared table, both as
    Parquet.  Null texts are empty and have the end id only; rows without a
    ``doc_id`` have no place in the order and are left out.
    """
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(definition)

    def tokenize(batches):
        encoder = Encoder(held.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encoder.encode(part["text"].to_pylist())
                # One byte place after the other compresses better.
                rows = [ids[a:b].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["part"], pa.array(rows, pa.binary())], names=["doc_id", "part", "ids"])

    shares = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
               .repartitionByRange(shares, "doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id()))
    tokens = f"{folder}/tokens"
    ordered.mapInArrow(tokenize, "doc_id long, part int, ids binary").write.option("compression", "zstd").parquet(tokens)
    rows = spark.read.schema("doc_id long, part int, ids binary").parquet(tokens)

    def values(blob: bytes) -> np.ndarray:
        return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(4, -1).T).view("<u4").ravel()

    def count(batches):
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                own = np.bincount(np.concatenate([values(x) for x in part["ids"].to_pylist()]), minlength=len(total))
                own[:len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["id", "n"])

    # One row per id of the vocabulary, whatever the size of the corpus.
    counted = rows.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, dtype=np.int64)
    counts[counted["id"]] = counted["n"]
    frequencies = frequency_table(counts)
    spark.createDataFrame([(frequencies.astype("<i8").tobytes(),)], "frequencies binary").coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)

    def encode(batches):
        """A file for each run of rows of one range; retried tasks write new files, and the index names the right ones."""
        out = part = None
        ids, docs_, size = [], [], 0

        def flush():
            nonlocal ids, docs_, size, block, at
            data = pack_block(np.array(docs_), np.array([len(x) for x in ids]), np.concatenate(ids), shared.value)
            out.write(data)
            row = (path, at, len(data), docs_[0], part, block, len(docs_), size)
            ids, docs_, size, block, at = [], [], 0, block + 1, at + len(data)
            return row

        def table_of(found):
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), kinds)], names=names)

        names = [x.split()[0] for x in INDEX_SCHEMA.split(", ")]
        kinds = [pa.string(), *[pa.int64()] * 3, *[pa.int32()] * 2, *[pa.int64()] * 2]
        for batch in batches:
            for doc_id, own, blob in zip(*(batch[c].to_pylist() for c in ("doc_id", "part", "ids"))):
                if own != part:
                    if out:
                        if ids:
                            yield table_of([flush()])
                        out.close()
                    part, block, at = own, 0, 0
                    path = f"{folder}/docs-{own:06d}-{doc_id + (1 << 63):020d}-{uuid.uuid4().hex}.ids"
                    out = output_stream(path)
                ids.append(values(blob))
                docs_.append(doc_id)
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield table_of([flush()])
        if out:
            if ids:
                yield table_of([flush()])
            out.close()

    rows.mapInArrow(encode, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files in ``folder``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` as little-endian uint32 bytes."""
    return _decode(spark, folder, lambda ids: ids.astype("<u4").tobytes(), "ids binary")


def _decode(spark: SparkSession, folder: str, of, column: str) -> DataFrame:
    """Decode every block and keep what ``of`` makes of a document's ids."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    frequencies = np.frombuffer(spark.read.parquet(f"{folder}/frequencies").first()[0], "<i8")
    shared = spark.sparkContext.broadcast(frequencies)
    # Ids before a file, then before a block in its file: no task orders more than the list of files.
    files = index.groupBy("file", "run").agg(F.min("first_doc").alias("first"), F.sum("ids").alias("n"))
    files = files.select("file", (F.sum("n").over(Window.orderBy("run", "first", "file")) - F.col("n")).alias("before"))
    inside = F.sum("ids").over(Window.partitionBy("file").orderBy("block")) - F.col("ids")
    blocks = index.withColumn("inside", inside).join(files, "file").select("file", "at", "size", (F.col("before") + F.col("inside")).alias("start"))
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    name, kind = column.split()

    def decode(batches):
        table_ = shared.value
        symbols = np.repeat(np.arange(len(table_), dtype=np.uint32), table_)
        for batch in batches:
            for file, at, size, start in zip(*(batch[c].to_pylist() for c in ("file", "at", "size", "start"))):
                store, inner = filesystem(file)
                with store.open_input_file(inner) as f:
                    docs, sizes, ids = unpack_block(f.read_at(size, at), table_, symbols)
                ends = np.concatenate(([0], np.cumsum(sizes.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs), pa.array(start + ends[:-1]), pa.array(sizes.astype(np.int64)),
                     pa.array([of(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.binary() if kind == "binary" else pa.int64())],
                    names=["doc_id", "start", "n_tokens", name])

    return blocks.repartition(tasks).mapInArrow(decode, f"doc_id long, start long, n_tokens long, {column}")


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_token_files``, with the CRC-32 of each document's ids in place of the ids."""
    return _decode(spark, folder, lambda ids: zlib.crc32(ids.astype("<u4")), "ids_crc32 long")


def token_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what is read back."""
    folder = new_folder(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return read_token_checksums(spark, folder)
