import pytest
from pyspark.sql import functions as F

from countwise.operators.joins import inner_join, inner_join_partitioned, join_cardinality, join_key_multiplicity

LEFT = [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")]
RIGHT = [(1, "x"), (1, "y"), (2, "z"), (4, "w"), (None, "v")]
EXPECTED = sorted([(1, "a", "x"), (1, "a", "y"), (1, "b", "x"), (1, "b", "y"), (2, "c", "z")])


def _sides(spark):
    return (
        spark.createDataFrame(LEFT, "k long, lv string"),
        spark.createDataFrame(RIGHT, "k long, rv string"),
    )


def test_inner_join_bag_semantics(spark):
    left, right = _sides(spark)
    res = inner_join(left, right, "k")
    assert res.columns == ["k", "lv", "rv"]
    assert sorted(tuple(r) for r in res.collect()) == EXPECTED


def test_name_clash_is_an_error(spark):
    left, right = _sides(spark)
    with pytest.raises(ValueError):
        inner_join(left.withColumn("x", F.lit(1)), right.withColumn("x", F.lit(2)), "k")


@pytest.mark.parametrize("n", [1, 2, 4, 8, 12])
def test_partitioned_join_has_exactly_n_tasks_and_same_rows(spark, n):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    left, right = _sides(spark)
    res = inner_join_partitioned(left, right, "k", n)
    assert sorted(tuple(r) for r in res.collect()) == EXPECTED
    assert res.rdd.getNumPartitions() == n
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_cardinality_without_pairs(spark):
    left, right = _sides(spark)
    assert tuple(join_cardinality(left, right, "k").first()) == (2, 5)
    mult = {r.k: (r.n_left, r.n_right, r.n_pairs) for r in join_key_multiplicity(left, right, "k").collect()}
    assert mult == {1: (2, 2, 4), 2: (1, 1, 1)}


def test_hot_key_join_matches_brute_force(spark):
    left = [(42, f"l{i}") for i in range(3)] + [(i, f"l{i}") for i in range(50)] + [(7, "dup"), (7, "dup")]
    right = [(42, f"r{i}") for i in range(300)] + [(i % 60, f"r{i}") for i in range(200)] + [(None, "n")]
    expected = sorted((lk, lv, rv) for lk, lv in left for rk, rv in right if lk is not None and lk == rk)
    res = inner_join(spark.createDataFrame(left, "k long, lv string"), spark.createDataFrame(right, "k long, rv string"), "k")
    assert sorted(tuple(r) for r in res.collect()) == expected


@pytest.mark.parametrize("n", [1, 4, 12])
def test_partitioned_join_salts_a_hot_key_and_keeps_rows(spark, n):
    # A made-up hot key 42 holding most of the right side, plus a hot key 7 on the left.
    left = [(42, f"l{i}") for i in range(3)] + [(7, f"h{i}") for i in range(400)] + [(i, f"l{i}") for i in range(60)]
    right = [(42, f"r{i}") for i in range(900)] + [(7, "x"), (7, "y")] + [(i % 70, f"r{i}") for i in range(300)] + [(None, "n")]
    expected = sorted((lk, lv, rv) for lk, lv in left for rk, rv in right if lk is not None and lk == rk)
    res = inner_join_partitioned(
        spark.createDataFrame(left, "k long, lv string"), spark.createDataFrame(right, "k long, rv string"), "k", n
    )
    assert res.rdd.getNumPartitions() == n
    rows = res.collect()
    assert sorted(tuple(r) for r in rows) == expected
    if n > 1:
        per_task = res.rdd.glom().map(len).collect()
        assert max(per_task) < len(expected) * 0.6


def test_copies_join_only_themselves(spark, data_dir):
    from countwise.plans.benchmark import copies_of, timed_join_workload

    tables = f"{data_dir}/sf0.001"
    left = spark.read.parquet(f"{tables}/left_records.parquet").select("k", "lv")
    right = spark.read.parquet(f"{tables}/right_records.parquet").select("k", "rv")
    base = inner_join(left, right, "k").count()
    assert inner_join_partitioned(copies_of(left, 3), copies_of(right, 3), ["k", "_copy"], 4).count() == 3 * base
    rows = timed_join_workload(spark, tables).collect()
    assert len(rows) == 14
    assert all(r.output_rows == base * r.copies and r.seconds > 0 for r in rows)


def test_join_workload_gives_no_task_more_than_its_share(spark, data_dir, monkeypatch):
    from countwise.plans import benchmark

    sizes, join = [], benchmark.inner_join_partitioned

    def spy(left, right, on, n):
        sizes.append(sum(benchmark._size(side, column)[1] for side, column in ((left, "lv"), (right, "rv"))) / n)
        return join(left, right, on, n)

    tables = f"{data_dir}/sf0.001"
    whole = benchmark.timed_join_workload(spark, tables).collect()
    monkeypatch.setattr(benchmark, "inner_join_partitioned", spy)
    monkeypatch.setattr(benchmark, "PUBLISHED_RUNS", [r for r in benchmark.PUBLISHED_RUNS if r[:2] in {(0.8, 1), (2.4, 4)}])
    limit = whole[0].input_bytes // 3
    monkeypatch.setattr(benchmark, "TASK_BYTES", limit)
    parts = benchmark.timed_join_workload(spark, tables).collect()
    # Slices follow the keys, so the one with the most frequent key is larger than the others.
    assert len(sizes) > 2 and max(sizes) < 2 * limit
    columns = ("published_gb", "partitions", "copies", "input_bytes", "input_rows", "output_rows")
    assert {tuple(r[c] for c in columns) for r in parts} < {tuple(r[c] for c in columns) for r in whole}


def test_two_key_join_spreads_a_hot_key_and_plans_for_many_tasks(spark):
    left = spark.range(3).selectExpr("1L AS a", "2L AS b", "id AS lv")
    right = spark.range(3000).selectExpr("1L AS a", "2L AS b", "id AS rv")
    joined = inner_join_partitioned(left, right, ["a", "b"], 12)
    per_task = joined.rdd.glom().map(len).collect()
    assert sum(per_task) == 9000 and max(per_task) < 9000 * 0.6
    assert inner_join_partitioned(left, right, ["a", "b"], 5000).columns == ["a", "b", "lv", "rv"]


def test_repeated_rows_of_a_hot_key_are_spread(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k int, lv string")
    right = spark.range(4000).selectExpr("1L AS k", "'same' AS rv").unionByName(spark.range(9).selectExpr("id AS k", "'other' AS rv"))
    joined = inner_join_partitioned(left, right, "k", 8)
    per_task = joined.rdd.glom().map(len).collect()
    assert sum(per_task) == 4002 and len(per_task) == 8 and max(per_task) < 4002 * 0.4


def test_without_hot_keys_nothing_is_counted_or_salted(spark):
    left = spark.range(1000).selectExpr("id AS k", "id AS lv")
    right = spark.range(2000).selectExpr("id AS k", "id AS rv")
    plan = inner_join_partitioned(left, right, "k", 4)._jdf.queryExecution().toString()
    assert "_salt" not in plan and "Aggregate" not in plan


def test_amounts_per_tier_and_dropped_rows(spark, scratch):
    from countwise.plans.joins import amount_by_tier, join_rejects

    # Accounts and events made up for the test.
    left = [(1, "x|tier=gold|tier=no"), (1, "x|tier=gold"), (2, None), (3, "xtier=gold"), (None, "tier=gold"), (9, "tier= gold")]
    right = [(1, "e|amt=1.50"), (1, "e|amt=-0.25|amt=7.00"), (1, "amt=3"), (2, "amt=2.00"), (3, None), (8, "amt=1.00"), (None, None)]
    ldf, rdf = spark.createDataFrame(left, "k long, lv string"), spark.createDataFrame(right, "k long, rv string")
    ldf.write.parquet(f"{scratch}/left_records.parquet")
    rdf.write.parquet(f"{scratch}/right_records.parquet")
    got = {r.tier: (r.n_pairs, None if r.amount is None else str(r.amount)) for r in amount_by_tier(spark, scratch).collect()}
    assert got == {"gold": (6, "2.50"), None: (2, "2.00")}
    dropped = sorted(map(tuple, join_rejects(ldf, rdf).collect()), key=str)
    assert dropped == sorted(
        [
            ("left", None, "tier=gold", "null_key"),
            ("left", 9, "tier= gold", "no_match"),
            ("right", 8, "amt=1.00", "no_match"),
            ("right", None, None, "null_key"),
        ],
        key=str,
    )
