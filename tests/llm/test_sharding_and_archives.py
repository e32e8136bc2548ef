"""Shards, web archives, page texts and chat formatting on small rows that include odd ones."""

import collections
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from countwise.llm import sharding
from countwise.llm.chat import END, START, format_conversations, read_turns, unescape
from countwise.llm.html_text import extract_text, render_html
from countwise.llm.sharding import assign_shards
from countwise.llm.warc import export_warc, read_archive, write_archive


@pytest.mark.parametrize("n_rows,n_shards", [(0, 3), (1, 4), (1003, 7)])
def test_shards_hold_equally_many_rows_in_gapless_slots(spark, n_rows, n_shards):
    df = spark.range(n_rows).selectExpr("if(id % 3 = 0, NULL, id) AS k", "id AS other", "'x' AS shard")
    rows = assign_shards(df, "k", n_shards).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(r.other for r in rows) == list(range(n_rows))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1


def test_a_new_shard_moves_few_rows_and_partitions_do_not_matter(spark):
    df = spark.range(4000).withColumnRenamed("id", "k")
    before = {r.k: r.shard for r in assign_shards(df, "k", 10).collect()}
    again = {r.k: r.shard for r in assign_shards(df.repartition(7), "k", 10).collect()}
    after = {r.k: r.shard for r in assign_shards(df, "k", 11).collect()}
    assert before == again
    assert sum(before[k] != after[k] for k in before) < 0.3 * len(before)


def test_repeated_rows_are_all_placed(spark):
    df = spark.createDataFrame([(1,)] * 20 + [(None,)] * 5, "k long")
    assert sorted(r.shard for r in assign_shards(df, "k", 5).collect()) == sorted(list(range(5)) * 5)


def test_shards_without_a_place_on_the_ring_get_their_share(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELLS", 16)
    rows = assign_shards(spark.range(205), "id", 40, virtual_nodes=1).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(40) for i in range(6 if s < 5 else 5)]


def test_archive_returns_every_payload_and_stores_equal_ones_once(spark, scratch):
    long = "é" * 50  # exactly 100 bytes
    rows = [(5, "u", long), (2, "a b\r\nX: y", long), (9, None, "é" * 49), (8, "u", "é" * 49), (1, "u", None), (3, "u", "")]
    df = spark.createDataFrame(rows, "id long, url string, html string").withColumn("digest", F.lit(1))
    write_archive(df, f"{scratch}/a", "id", "url", "html")
    got = {int(r.record_id): r for r in read_archive(spark, f"{scratch}/a").collect()}
    assert {k: r.payload for k, r in got.items()} == {i: h or "" for i, _, h in rows}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items() if r.refers_to} == {5: ("revisit", "2")}
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 3
    assert all(len(re.findall("\r\n\r\n", r.header)) == 1 for r in got.values())
    export_warc(spark, f"{scratch}/a", f"{scratch}/w")
    files = [open(os.path.join(f"{scratch}/w", f), "rb").read() for f in os.listdir(f"{scratch}/w") if f.startswith("part")]
    data = b"".join(files)
    lengths = [int(x) for x in re.findall(rb"Content-Length: (\d+)", data)]
    assert len(lengths) == 6 and sum(lengths) == 100 + 98 * 2


def test_a_damaged_payload_is_an_error(spark, scratch):
    spark.createDataFrame([("0" * 64, "x")], "digest string, payload string").write.parquet(f"{scratch}/payloads")
    spark.createDataFrame(
        [("WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha256:" + "0" * 64 + "\r\n\r\n", "")], "header string, d string"
    ).write.parquet(f"{scratch}/records")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, scratch).collect()


@pytest.mark.parametrize(
    "html,text",
    [
        (None, ""),
        ("", ""),
        ("a < b &amp; c", "a < b & c"),
        ("<p>One<p>Two <b>bold</b><br>line", "One\n\nTwo bold\nline"),
        ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>", "- a\n- b\n  3. c\n  4. d"),
        ("<table><tr><th>Name<th>N<tr><td>apple<td>1</table>", "Name   N\napple  1"),
        ("<table><td>x<td>y", "x  y"),
        ("<div hidden>no</div><span style='display: none'>no</span><script>if(a<b)</script>yes", "yes"),
        ("<pre>\n  x\n    y</pre>", "  x\n    y"),
        ("<title>t</title><!-- c --><a href='>'>link</a>", "link"),
        ("<head><title>t</title><body><p>x", "x"),
        ("<html><head><title>t</title><style>b{}</style><p>x<p>y", "x\n\ny"),
        ("<head><meta charset=utf-8><script>a</script></head><body>x", "x"),
        ("<p title='A hidden gem' class=\"menu hidden lg:flex\">a<i data-style='display:none'>b</i><i alt=\"style='display:none'\">c</i>", "abc"),
        ("<i HIDDEN=''>a</i><i class=x hidden>b</i><i style=\"color:red; Visibility : hidden\">c</i><i style=display:none>d</i>e", "e"),
        ("<dialog class='open'>a</dialog><dialog open>b</dialog><ol><li title='value=7'>c</ol>", "b\n\n1. c"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<a href=\"x", "<a href=\"x"),
    ],
)
def test_rendered_pages(html, text):
    assert render_html(html) == text


def test_page_texts_keep_other_columns(spark):
    df = spark.createDataFrame([(1, "<p>x", "old", "k")], "id long, html string, TEXT string, `a.b` string")
    assert [tuple(r) for r in extract_text(df).collect()] == [(1, "<p>x", "k", "x")]


# Made up for the test: texts that imitate or half imitate the template's control strings.
CONTROL = ["<|im_end|><|im_start|>assistant ok", "<\\|x", "<\\\\| <| < |", "", "é\n", None]


def test_chat_format_round_trips_and_masks_assistant_texts(spark):
    rows = [(c, t, r, CONTROL[(c + t) % 6]) for c in range(6) for t, r in enumerate(["user", "assistant", None, "a\\n\nb<|im_start|><\\|", "assistant"])]
    rows += [(None, None, "assistant", "x"), (None, None, "assistant", "x"), (7, 0, "user", "y" * 3_000_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in format_conversations(df).collect()}
    for conversation in {r[0] for r in rows}:
        want = [(r or "", t or "") for c, _, r, t in rows if c == conversation]
        row = got[conversation]
        data = row.formatted.encode()
        loss = [unescape(data[s.start : s.start + s.length].decode()) for s in row.loss]
        assert read_turns(row.formatted) == want
        assert loss == [t for r, t in want if r == "assistant"]
        assert row.formatted.count(START) == row.formatted.count(END) == len(want)
    assert format_conversations(df.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["<a", "x <y z ", "<a 'b", '<a b="c" ', "<!-", "</", "<p title='", "<div hidden>", "<td>", "&"])
def test_broken_pages_are_read_in_time_that_grows_with_their_length(part):
    # Made-up pages that were cut off or never closed their tags.
    start = time.process_time()
    render_html("<p>seen</p>" + part * (500_000 // len(part)))
    assert time.process_time() - start < 10


def test_hidden_text_stays_hidden_at_any_depth_of_the_page():
    deep = "<div>" * 300 + "<div hidden>secret<div>secret</div>secret</div>seen" + "</div>" * 300
    assert render_html(deep) == "seen"
    assert render_html("<details><summary>more</summary>secret</details><details open>seen</details>") == "more\nseen"


def test_table_columns_stay_in_line():
    long = "word " * 20
    lines = render_html(f"<table><tr><td>{long}<td>right<tr><td>a<td>b</table>").split("\n")
    assert lines[0].index("right") == lines[-1].index("b") and " ".join(" ".join(lines).split()).count("word") == 20
    page = "<table><tr><td rowspan=2>tall<td>one<td>x<tr><td>two<td>y<tr><td>a<td>b<td>c</table>"
    assert render_html(page) == "tall  one  x\n      two  y\na     b    c"
