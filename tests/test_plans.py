"""Plan shape: one shuffle for a word count, no Python in it, pruned and pushed-down scans."""

import contextlib
import io

from countwise.operators.text import word_count
from countwise.plans import countfiles, joins


def _plan(df, mode="simple"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_word_count_has_one_exchange_and_no_python(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/text_lines.parquet")
    plan = _plan(word_count(lines, "line"))
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<line:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(joins.orders_lineitem_join(spark, f"{data_dir}/sf0.001"))
    assert "o_totalprice" not in plan and "l_extendedprice" not in plan


def test_run_prefix_reaches_the_scan(spark, data_dir):
    plan = _plan(countfiles.run_count_delta(spark, f"{data_dir}/sf0.001"))
    assert "StringStartsWith(path,/counts/run-2026-03-23/)" in plan


def test_jobs_with_several_totals_tokenize_once(spark, data_dir):
    from countwise.plans import corpus

    # The counts are written first; what is left reads them and never the text.
    for job in (corpus.tf_idf, corpus.collocations):
        files = job(spark, f"{data_dir}/sf0.001").inputFiles()
        assert files and not any("text_lines" in f for f in files)
