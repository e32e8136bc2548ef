import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from countwise.operators.text import word_count
from countwise.sinks.kv_text import kv_text_sink
from countwise.sources.landing import landing_file_inventory
from countwise.sources.text import text_scan


def _write(folder, name, data):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def _lines(df):
    return sorted(r.line for r in df.collect())


def test_all_line_terminators(spark, scratch):
    _write(scratch, "a.txt", b"a\nb\r\nc\rd\n\ne")
    assert _lines(text_scan(spark, scratch)) == sorted(["a", "b", "c", "d", "", "e"])


def test_byte_order_mark_only_at_file_start(spark, scratch):
    _write(scratch, "a.txt", b"\xef\xbb\xbfa b\n\xef\xbb\xbfa\n")
    assert _lines(text_scan(spark, scratch)) == sorted(["a b", "﻿a"])


def test_hidden_files_skipped_and_gzip_read(spark, scratch):
    _write(scratch, "a.txt", b"plain\n")
    _write(scratch, "b.gz", gzip.compress(b"\xef\xbb\xbfzipped\nline"))
    _write(scratch, "_x", b"hidden\n")
    _write(scratch, ".y", b"hidden\n")
    _write(scratch, "_metadata", b"hidden\n")
    _write(scratch, "_a=b", b"hidden\n")
    assert _lines(text_scan(spark, scratch)) == sorted(["plain", "zipped", "line"])


def test_subdirectories_only_when_recursive(spark, scratch):
    _write(scratch, "a.txt", b"top\n")
    _write(scratch, "sub/b.txt", b"below\n")
    assert _lines(text_scan(spark, scratch)) == ["top"]
    assert _lines(text_scan(spark, scratch, recursive=True)) == ["below", "top"]


def test_invalid_utf8_becomes_replacement_and_merges(spark, scratch):
    # Bytes made up for the test: two tokens broken by different invalid UTF-8 bytes.
    _write(scratch, "a.txt", b"a\xff a\xfe\n")
    assert [(r.word, r.cnt) for r in word_count(text_scan(spark, scratch), "line").collect()] == [("a�", 2)]


def test_empty_folder_and_missing_path(spark, scratch):
    os.makedirs(os.path.join(scratch, "empty"))
    assert text_scan(spark, os.path.join(scratch, "empty")).count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        text_scan(spark, os.path.join(scratch, "missing")).count()


def test_scan_with_path_and_inventory(spark, scratch):
    root = os.path.join(scratch, "land")
    _write(root, "a/x.txt", b"1\n2\n")
    _write(root, "a/_tmp", b"skip\n")
    _write(root, "a/empty.txt", b"")
    _write(root, "a/sub/y.txt", b"deep\n")
    lines = text_scan(spark, os.path.join(root, "a"), with_path=True)
    lines = lines.selectExpr("substring_index(path, '/land', -1) AS path", "line")
    listing = spark.createDataFrame(
        [("/a/x.txt", 4), ("/a/_tmp", 5), ("/a/empty.txt", 0), ("/a/sub/y.txt", 5)], "path string, n_bytes long"
    )
    got = {r.path: (r.is_read, r.n_lines) for r in landing_file_inventory(listing, lines, ["/a"]).collect()}
    assert got == {"/a/x.txt": (True, 2), "/a/_tmp": (False, 0), "/a/empty.txt": (True, 0), "/a/sub/y.txt": (False, 0)}


def _read_bytes(folder):
    parts = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    return b"".join(open(os.path.join(folder, n), "rb").read() for n in parts)


def test_sink_writes_raw_lines(spark, scratch):
    # Keys with quotes, a backslash, a vertical tab and a comma, made up for the test.
    df = spark.createDataFrame([('"q"', 1), ("a\\b", 2), ("\x0bv", 3), ("x,y", 4)], "word string, cnt long")
    out = os.path.join(scratch, "out")
    kv_text_sink(df, out)
    assert _read_bytes(out) == b'"q"\t1\na\\b\t2\n\x0bv\t3\nx,y\t4\n'
    assert os.path.exists(os.path.join(out, "_SUCCESS"))


def test_sink_on_no_rows_and_existing_folder(spark, scratch):
    empty = spark.createDataFrame([], "word string, cnt long")
    out = os.path.join(scratch, "out")
    kv_text_sink(empty, out)
    assert _read_bytes(out) == b""
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    os.makedirs(os.path.join(scratch, "exists"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        kv_text_sink(empty, os.path.join(scratch, "exists"))


@pytest.mark.parametrize("row", [(None, 1), ("a", None), ("a\tb", 1), ("a\rb", 1), ("a\nb", 1)])
def test_sink_rejects_null_fields_and_separators_in_keys(spark, scratch, row):
    df = spark.createDataFrame([row], "word string, cnt long")
    with pytest.raises(Exception):
        kv_text_sink(df, os.path.join(scratch, "bad"))



def test_recursive_read_rule(spark):
    from countwise.sources.landing import is_read_by_line_reader

    paths = ["/r/a.txt", "/r/sub/b.txt", "/r/sub/_c", "/r/.d", "/other/e.txt"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: r.ok for r in df.select("path", is_read_by_line_reader("path", ["/r"], recursive=True).alias("ok")).collect()}
    assert got == {"/r/a.txt": True, "/r/sub/b.txt": True, "/r/sub/_c": False, "/r/.d": False, "/other/e.txt": False}
    flat = {r.path: r.ok for r in df.select("path", is_read_by_line_reader("path", ["/r"]).alias("ok")).collect()}
    assert flat["/r/sub/b.txt"] is False and flat["/r/a.txt"] is True


def test_a_first_word_that_begins_with_a_byte_order_mark_comes_back_whole(spark, scratch):
    from countwise.sinks.kv_text import kv_text_sink, read_kv_text

    words = {"\ufeffa": 1, "\ufeff\ufeffa": 1, "\uff21": 3, "\U0001f600": 4}
    for name, single in (("one", True), ("many", False)):
        df = spark.createDataFrame(list(words.items()), "word string, cnt long").repartition(4)
        kv_text_sink(df, f"{scratch}/{name}", single_file=single)
        assert sorted(map(tuple, read_kv_text(spark, f"{scratch}/{name}").collect())) == sorted(words.items())


def test_merged_count_files_set_invalid_lines_aside(spark, scratch):
    from countwise.plans.jobs import merge_count_files_job
    from countwise.sinks.kv_text import read_kv_text

    # Count lines made up for the test, some malformed on purpose.
    lines = ["a\t2", "a\t3", "b\t-1", "no tab", "\t5", "a\t1\t1", "a\t 1", None, "c\t9223372036854775808"]
    df = spark.createDataFrame([("/r/p", i, line) for i, line in enumerate(lines)], "path string, line_no long, line string")
    merge_count_files_job(df, f"{scratch}/out", f"{scratch}/bad")
    assert sorted(map(tuple, read_kv_text(spark, f"{scratch}/out").collect())) == [("a", 5), ("b", -1)]
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/bad").collect()) == [3, 4, 5, 6, 7, 8]
