"""Readers of text files, on small files the tests write."""

import os
import tempfile

from tessera.sources.corpus import list_empty_files, read_corpus, read_word_list
from tessera.sources.delimited import parse_delimited, read_delimited
from tessera.sources.lines import numbered_lines


def test_read_delimited_numbers_lines_per_file(spark):
    # Made-up enrollment files: a header, a quoted comma, a blank and a short line.
    folder = tempfile.mkdtemp(prefix="csv-test-")
    files = {
        "a.csv": "student_id,student_name,course\r\nS1,Ann,\"Big Data, Advanced\",MCA\r\n\r\nS2,Bo\r\n",
        "b.csv": "S3,Cy,OS,BCA,2021,Dr. Q,Core,40,10,80.0,2021-01-01,3.0,A,Pass,Spring,extra\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = {(r.file_name, r.line_no): r for r in read_delimited(spark, folder).collect()}
    assert sorted(got) == [("a.csv", 1), ("a.csv", 2), ("a.csv", 4), ("b.csv", 1)]
    assert got[("a.csv", 2)].course == "Big Data, Advanced" and got[("a.csv", 2)].program == "MCA"
    assert got[("a.csv", 4)].student_name == "Bo" and got[("a.csv", 4)].course is None
    assert got[("b.csv", 1)].period == "Spring" and got[("b.csv", 1)].classes_attended == 40
    lines = spark.createDataFrame([(n, i + 1, l) for n, t in files.items() for i, l in enumerate(t.split("\n"))],
                                  "file_name string, line_no long, line string")
    assert sorted(tuple(r) for r in parse_delimited(lines).collect()) == sorted(tuple(r) for r in got.values())


def test_one_file_is_numbered_by_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="lines-test-")
    texts = {"long.txt": [f"line {i}" + "." * (i % 50) for i in range(5000)], "short.txt": ["", "a", "", "b"]}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        found = numbered_lines(spark, folder)
        got = {(r.file_name, r.line_no): r.line for r in found.collect()}
        assert spark.read.text(folder).rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)}


def test_read_word_list_trims_and_dedups(spark):
    # A made-up stop list with a comment, blanks, tabs, CRLF ends and a repeat.
    folder = tempfile.mkdtemp(prefix="words-test-")
    with open(os.path.join(folder, "stop.txt"), "w", newline="") as f:
        f.write("# list\r\nthe\r\n  a \r\n\r\nthe\r\nof\tnote\r\n\t\r\n")
    assert sorted(r.word for r in read_word_list(spark, folder).collect()) == ["# list", "a", "of", "the"]


def test_corpus_with_empty_files_at_any_depth(spark, tmp_path):
    texts = {"1.txt": "one", "2.txt": "", "a/3.txt": "", "a/b/4.txt": "four\n", "a/b/c/d/5.txt": "", "e/6.txt.bak": " ", "_hidden/7.txt": "", "a/.8.txt": ""}
    for name, text in texts.items():
        path = tmp_path / "texts" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    seen = {name.split("/")[-1]: text for name, text in texts.items() if "_" not in name and "/." not in name}
    for folder in (str(tmp_path / "texts"), f"file:{tmp_path}/texts/"):
        rows = read_corpus(spark, folder).collect()
        assert {r.file_name: r.text for r in rows} == seen and len(rows) == len(seen)
        assert {r.doc for r in rows} == set("123456")
        assert sorted(r.file_name for r in list_empty_files(spark, folder).collect()) == ["2.txt", "3.txt", "5.txt"]
