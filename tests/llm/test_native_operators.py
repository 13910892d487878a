"""URL rules, fingerprints and secrets against plain versions of their rules.  All credentials here are made up."""

import hashlib
import os
import random
import re
from collections import Counter

import duckdb
import xxhash

from tessera.llm.fingerprints import document_fingerprints, fingerprints_of_edits, with_fingerprint
from tessera.llm.secrets import document_secrets, find_secrets, redact_secrets
from tessera.llm.url_rules import PAGE_RULES, PAGE_VERDICTS_SQL, judge_urls, page_verdicts

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def base_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def read(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_page_verdicts_equal_their_sql(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{data_dir}/pages.parquet'")
    assert Counter(con.execute(PAGE_VERDICTS_SQL).fetchall()) == Counter(map(tuple, page_verdicts(spark, data_dir).collect()))


def test_odd_urls(spark):
    urls = [None, "", "example.com/en/", "x://EXAMPLE.com/en/a?b", "x://example.com", "x://a.b.net/es/", "x://net/fr", "x://notnet/fr/", "x://www.example.com/en/://x",
            "x://y.com?/en/", "x://" + "a." * 5000 + "com/" + "d/" * 5000, "x://example.com/en/a?b"]
    want = {1: (None, "allow"), 3: ("example.com/en/", "block"), 4: (None, "allow"), 5: ("net/es/", "block"), 6: (None, "allow"), 7: (None, "allow"),
            8: ("www.example.com/en/", "allow"), 9: (None, "allow"), 10: ("com/", "allow"), 11: ("example.com/en/", "block")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(11, urls[11], "h")], "page_id long, url string, host string")
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 1 and all((r.rule, r.verdict) == want.get(r.page_id, (None, "allow")) for r in got)
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def test_fingerprints_of_documents(spark, data_dir):
    docs = sorted((r.doc_id, r.text or "") for r in read(spark, data_dir, "documents").collect())
    got = {r.doc_id: r for r in document_fingerprints(spark, data_dir).collect()}
    prints = {}
    for (doc_id, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        r, q = got[doc_id], len(text) // 4
        edited = text[:len(text) - q] + after[:q]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint and 0 <= r.near_next <= 1
    long = [r for r in got.values() if r.n_chars > 2000]
    assert 0.5 < sum(r.near_edited for r in long) / len(long) < 0.75 and len(got) == len(docs)


def plain_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text).encode().split()
    kept = set()
    for i in range(max(1, len(words) - 4) if words else 0):
        seed = 42
        for word in words[i:i + 5]:
            seed = xxhash.xxh64_intdigest(word, seed)
        kept.add(seed - (1 << 64) if seed >> 63 else seed)
    return sorted(h for h in kept if h < -(1 << 63) + (1 << 62))


def test_fingerprints_and_likeness_recomputed(spark, data_dir):
    docs = sorted((r.doc_id, r.text or "") for r in read(spark, data_dir, "documents").collect() if (r.text or "").isascii())
    table = spark.createDataFrame(docs, "doc_id long, text string")
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in docs}
    following = dict(zip(prints, [*list(prints)[1:], next(iter(prints))]))
    alike = lambda a, b: len({*a} & {*b}) / len({*a} | {*b}) if a or b else 1.0
    for r in fingerprints_of_edits(table).collect():
        assert r.fingerprint == prints[r.doc_id] and r.edited_fingerprint == plain_fingerprint(r.edited)
        assert r.near_edited == alike(r.fingerprint, r.edited_fingerprint) and r.near_next == alike(r.fingerprint, prints[following[r.doc_id]])


def test_fingerprints_of_parts_merge(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(100):
        words = [str(rnd.randrange(1000)) for _ in range(rnd.randint(9, 60))]
        cut = rnd.randint(5, len(words) - 4)
        rows.append(tuple(" ".join(w) for w in (words, words[:cut], words[cut - 4:])))
    df = spark.createDataFrame(rows, "whole string, head string, tail string")
    for c in df.columns:
        df = with_fingerprint(df, c, f"{c}_print")
    assert all({*r.head_print} | {*r.tail_print} == {*r.whole_print} for r in df.collect())


def test_fingerprints_of_a_very_long_text(spark):
    text = "far away " * 400_000
    rows = fingerprints_of_edits(spark.createDataFrame([(1, text), (2, "x y")], "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_chars for r in rows} == {1: len(text), 2: 3} and all(len(r.fingerprint) <= 2 for r in rows)


def test_fingerprints_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "ab"), (5, "one two three four five six seven"), (5, "one two three four five six seven"), (9, "é 漢 😀 x"), (None, "no id")]
    got = Counter((r.doc_id, r.edited) for r in fingerprints_of_edits(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, need int")).collect())
    seven = "one two three four five six seven"
    assert got == Counter([(1, ""), (2, ""), (3, "ab"), (5, seven[:25] + "é 漢 😀 x"), (5, seven[:25] + "é 漢 😀 x"), (9, "é 漢 😀 ")])
    alone = fingerprints_of_edits(spark.createDataFrame([(7, "a b c d e f g h")], "doc_id long, text string")).collect()
    assert (alone[0].edited, alone[0].near_next) == ("a b c d e f a b", 1.0)
    assert fingerprints_of_edits(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_secrets_of_documents(spark, data_dir):
    got = {r.doc_id: r for r in document_secrets(spark, data_dir).collect()}
    for r in read(spark, data_dir, "documents").collect():
        spans = base_spans(r.text or "")
        told = ",".join(f"{k}:{a}:{b}" for a, _, b, k in spans)
        own = got[r.doc_id]
        assert (own.n_assign, own.n_access, own.n_hex) == tuple(sum(s[3] == k for s in spans) for k in ("assign", "access", "hex"))
        assert own.base_sha256 == hashlib.sha256(told.encode()).hexdigest() and {*filter(None, told.split(","))} <= {*own.spans.split(",")}
    assert any(r.n_assign for r in got.values())


def test_weak_parts_need_their_complement(spark):
    key, access = "abcdEFGH" * 5, "AKIA" + "Q7" * 8
    far = " word" * 200
    rows = [(1, f"é {access} 😀 {key} https://api.example.org/x"), (2, f"{key} https://api.example.org/x"), (3, f"{access}{far} {key}"), (4, None), (5, ""),
            (6, f"secret = 'short' password: secret: abcdefghijk"), (7, f"{access} {key} " * 3000), (None, f"token={key}")]
    docs = spark.createDataFrame([(*r, 1, "d") for r in rows], "doc_id long, text string, start int, digest string")
    got = {r.doc_id: [(s.start, s.rank, s.end, s.kind) for s in r.spans] for r in find_secrets(docs).collect()}
    assert [s[3] for s in got[1]] == ["access", "key", "endpoint"] and got[1][0][0] == 2 and got[1][1][0] == 25
    assert got[2] == got[4] == got[5] == [] and [s[3] for s in got[3]] == ["access"] and len(got[7]) == 6000
    for doc_id, text in rows:
        assert [s for s in got[doc_id] if s[1] < 3] == base_spans(text or "")
    clean = {r.doc_id: r for r in redact_secrets(docs).collect()}
    assert clean[1].text == "é [secret] 😀 [secret] https://api.example.org/x" and clean[2].text == rows[1][1]
    assert clean[4].text is None and clean[None].text == "[secret]" and len(clean) == len(rows) and clean[7].text == "[secret] [secret] " * 3000
