"""Tables written batch by batch: a batch that is written again counts once."""

from countwise.plans.messages import repair_windows
from countwise.plans.upsert import upsert_text_batch, word_totals
from countwise.session import fresh_dir
from countwise.sinks import fold_running_totals, read_batches, write_batch


def test_an_upsert_applied_again_replaces_itself(spark):
    table = fresh_dir(spark, "t")
    lines = [spark.createDataFrame([(x,)], "line string") for x in ("a b a", "a c")]
    for batch, rows in (("1", lines[0]), ("2", lines[1]), ("1", lines[0])):
        upsert_text_batch(table, batch, rows)
    assert sorted(map(tuple, word_totals(spark, table).collect())) == [("a", 3), ("b", 1), ("c", 1)]


def test_running_totals_keep_null_keys_and_several_values(spark):
    table, schema = fresh_dir(spark, "t"), "source string, n long, m long"
    write_batch(spark.createDataFrame([(None, 1, 10), ("x", 2, 20)], schema), table, "007")
    write_batch(spark.createDataFrame([(None, 3, 30)], schema), table, "8")
    got = fold_running_totals(read_batches(spark, table, schema), ["source"], ["n", "m"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 3, 30), ("x", 2, 20)], key=str)


def test_a_table_of_empty_batches_is_empty(spark):
    table = fresh_dir(spark, "t")
    write_batch(spark.createDataFrame([], "word string"), table, "1")
    assert read_batches(spark, table, "word string").collect() == []


def test_a_repair_done_again_lists_the_same_changes(spark):
    root = fresh_dir(spark, "repair")
    counts = [
        spark.createDataFrame(rows, "at string, word string, cnt long").selectExpr("timestamp(at) AS window_start", "word", "cnt")
        for rows in ([("2026-03-01", "a", 5), ("2026-03-01", "b", 1)], [("2026-03-01", "a", 2), ("2026-03-02", "c", 1)])
    ]
    write_batch(counts[0], f"{root}/published", "on-time")
    for run in ("1", "2"):
        changes = repair_windows(spark, f"{root}/published", "late", counts[1], f"{root}/changes-{run}")
        assert sorted((r.word, r.cnt_before, r.cnt_after) for r in changes.collect()) == [("a", 5, 7), ("c", 0, 1)]
