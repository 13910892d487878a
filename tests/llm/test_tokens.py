"""Token ids, packing and token files against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import pack_documents, packed_documents
from tessera.llm.token_files import decode_ids, encode_ids, frequency_table, read_token_files, token_file_roundtrip, write_token_files
from tessera.llm.store import new_folder
from tessera.llm.tokens import Encoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def plain(name, texts):
    t = Tokenizer.from_str(tokenizer_file(name))
    return [t.encode(x or "", add_special_tokens=False).ids + [2] for x in texts]


def digest(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


# Made-up texts: white space of all kinds, marks, special tokens and very long words.
rnd = random.Random(1)
ODD = ["".join(rnd.choice("ab'sté  \n\t\x1c\x85\xa0 .,1٣漢字́İſ😀<|>\x01") for _ in range(rnd.randint(0, 40))) for _ in range(3000)]
ODD += [None, "", " ", "a <|endoftext|>  b", "x" * 3000, "word " * 20_000, " I've we'll  IT'S\n\n\tx "]


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_the_tokenizer(name):
    ids, ends = Encoder(tokenizer_file(name)).encode(ODD)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == plain(name, ODD)


def check_packing(rows, texts, window):
    want = {d: ids for d, ids in texts}
    places = {}
    for r in rows:
        ids = want[r.doc_id]
        assert r.doc_tokens == len(ids) and r.ids_crc32 == digest(ids[r.start:r.start + r.length])
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    spans = sorted((str(r.doc_id), r.start, r.length) for r in rows)
    assert sum(s[2] for s in spans) == sum(map(len, want.values())) and len({s[:2] for s in spans}) == len(spans)
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= window
    return len(places)


def test_packing_of_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text").collect()
    texts = list(zip([d.doc_id for d in docs], plain(FILES[1], [d.text for d in docs])))
    n = check_packing(packed_documents(spark, data_dir).collect(), texts, 4096)
    assert n * 4096 <= 1.03 * sum(len(ids) for _, ids in texts)


def test_packing_of_odd_rows(spark):
    rows = list(enumerate(ODD)) + [(None, "no id")]
    docs = spark.createDataFrame([(*r, 5, 6) for r in rows], "doc_id long, text string, length int, units int")
    check_packing(pack_documents(docs, tokenizer_file(FILES[1]), 64).collect(), list(zip([r[0] for r in rows], plain(FILES[1], [r[1] for r in rows]))), 64)
    assert pack_documents(docs.limit(0), tokenizer_file(FILES[1])).collect() == []
    twice = pack_documents(spark.createDataFrame([(1, "same")] * 50, "doc_id long, text string"), tokenizer_file(FILES[1])).collect()
    assert len({(r.sequence_id, r.offset) for r in twice}) == 50


def test_numeral_system_round_trip():
    g = np.random.default_rng(1)
    for n in (0, 1, 2047, 2048, 5000, 300_000):
        ids = np.minimum(g.zipf(1.2, n), 50_000)
        table = frequency_table(np.bincount(ids, minlength=10))
        symbols = np.repeat(np.arange(len(table), dtype=np.uint32), table)
        assert np.array_equal(decode_ids(*encode_ids(ids, table), n, table, symbols), ids)


def test_token_files_of_documents(spark, data_dir):
    docs = sorted(spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text").collect())
    want, start = [], 0
    for d, ids in zip(docs, plain(FILES[0], [d.text for d in docs])):
        want.append((d.doc_id, start, len(ids), digest(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_file_roundtrip(spark, data_dir).collect())) == want


def test_token_files_of_odd_rows(spark):
    rows = [(i * 7 % 4001 - 2000, t) for i, t in enumerate(ODD)] + [(None, "left out"), (5000, "twice"), (5000, "twice")]
    for some in (rows, []):
        folder = new_folder(spark, "test-token-files")
        write_token_files(spark.createDataFrame([(*r, 1) for r in some], "doc_id long, text string, part int"), tokenizer_file(FILES[0]), folder)
        kept = sorted((r for r in some if r[0] is not None), key=lambda r: r[0])
        got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
        assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == list(zip([r[0] for r in kept], plain(FILES[0], [r[1] for r in kept])))
