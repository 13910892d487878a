"""Round trip of pages through archives in ZIP packages."""

import base64
import hashlib
import io
import os
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from tessera.llm import web_archives
from tessera.llm.store import new_folder
from tessera.llm.web_archives import page_archive_roundtrip, read_packages, write_packages, zip_members


def expected(pages, least=0):
    first = {}
    for i, _, html in pages:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    out = []
    for i, _, html in pages:
        data = (html or "").encode()
        ref = first.get(html or "") if len(data) >= least else i
        ref = None if ref == i else ref
        out.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if ref is None else "revisit", ref))
    return Counter(out)


def test_pages(spark, data_dir):
    pages = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url", "html").collect()]
    assert Counter(map(tuple, page_archive_roundtrip(spark, data_dir).collect())) == expected(pages)


@pytest.mark.parametrize("least", [0, 3])
def test_odd_pages(spark, least):
    pages = [(5, "x://a b\r\nc/é%41", "same"), (3, None, "same"), (4, "x://q", None), (9, "x://q", ""), (None, "x://n", "same"), (7, "", "é\r\n\r\nWARC/1.1\x00"),
             (7, "", "é\r\n\r\nWARC/1.1\x00"), (8, "x", "long " * 200_000), (None, None, "alone")]
    rows = spark.createDataFrame([(*p, "d", 1) for p in pages], "page_id long, url string, html string, digest string, refers_to int")
    got = read_packages(write_packages(rows, new_folder(spark, "test-archives"), least)).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == expected(pages, least)
    assert {(r.page_id, r.url, r.html) for r in got if r.record_type == "response"} <= {(i, u, h or "") for i, u, h in pages}
    assert read_packages(write_packages(rows.limit(0), new_folder(spark, "test-archives"))).collect() == []


@pytest.mark.parametrize("wide", [False, True])
def test_directory_of_a_package(wide, monkeypatch):
    if wide:
        for name in ("ZIP64_LIMIT", "ZIP_FILECOUNT_LIMIT"):
            monkeypatch.setattr(zipfile, name, 1)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("a", b"first")
        z.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        z.writestr("b/c", b"second")
        z.comment = b"a comment"
    members = zip_members(pa.BufferReader(data.getvalue()))
    assert {k: data.getvalue()[a:a + n] for k, (a, n) in members.items()} == {"a": b"first", "b/c": b"second"}
    with pytest.raises(ValueError):
        web_archives.zip_members(pa.BufferReader(b"nothing"))
