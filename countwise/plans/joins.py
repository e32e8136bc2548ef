"""Join jobs over ``left_records (k, lv)`` and ``right_records (k, rv)``, and the shared orders/lineitem tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators import joins as ops
from countwise.sources.tables import read_table

# The same results in SQL over one view per table, for checking with another engine (DuckDB).
INNER_JOIN_SQL = "SELECT l.k, l.lv, r.rv FROM left_records l JOIN right_records r ON l.k = r.k"
JOIN_KEY_MULTIPLICITY_SQL = (
    "SELECT k, n_left, n_right, n_left * n_right AS n_pairs FROM "
    "(SELECT k, count(*) AS n_left FROM left_records WHERE k IS NOT NULL GROUP BY k) "
    "JOIN (SELECT k, count(*) AS n_right FROM right_records WHERE k IS NOT NULL GROUP BY k) USING (k)"
)
JOIN_CARDINALITY_SQL = (
    f"SELECT count(*) AS n_keys, CAST(coalesce(sum(n_pairs), 0) AS BIGINT) AS n_pairs FROM ({JOIN_KEY_MULTIPLICITY_SQL})"
)
ORDERS_LINEITEM_JOIN_SQL = (
    "SELECT o_orderkey, o_custkey, l_linenumber, l_partkey FROM orders JOIN lineitem ON o_orderkey = l_orderkey"
)

AMOUNT_BY_TIER_SQL = (
    r"SELECT regexp_extract_all(lv, '(?:^|\|)tier=([^|]*)', 1)[1] AS tier, count(*) AS n_pairs, "
    r"CAST(sum(CASE WHEN regexp_full_match(amt, '-?[0-9]+\.[0-9]{2}') THEN CAST(amt AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS amount "
    r"FROM (SELECT lv, regexp_extract_all(rv, '(?:^|\|)amt=([^|]*)', 1)[1] AS amt "
    "FROM left_records l JOIN right_records r ON l.k = r.k) GROUP BY 1"
)
JOIN_REJECTS_SQL = (
    "SELECT 'left' AS side, k, lv AS payload, CASE WHEN k IS NULL THEN 'null_key' ELSE 'no_match' END AS reason "
    "FROM left_records l WHERE NOT EXISTS (SELECT 1 FROM right_records r WHERE r.k = l.k) UNION ALL "
    "SELECT 'right', k, rv, CASE WHEN k IS NULL THEN 'null_key' ELSE 'no_match' END "
    "FROM right_records r WHERE NOT EXISTS (SELECT 1 FROM left_records l WHERE r.k = l.k)"
)


def _sides(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    left = read_table(spark, tables, "left_records").select("k", "lv")
    right = read_table(spark, tables, "right_records").select("k", "rv")
    return left, right


def inner_join(spark: SparkSession, tables: str) -> DataFrame:
    """``k, lv, rv`` for every pair of left and right rows with equal, non-NULL ``k``."""
    left, right = _sides(spark, tables)
    return ops.inner_join(left, right, "k").select("k", "lv", "rv")


def inner_join_partitioned(spark: SparkSession, tables: str, n: int = 4) -> DataFrame:
    """The same join run by exactly ``n`` join tasks (``n`` in 1, 2, 4, 8, 12 in the published runs)."""
    left, right = _sides(spark, tables)
    return ops.inner_join_partitioned(left, right, "k", n).select("k", "lv", "rv")


def join_key_multiplicity(spark: SparkSession, tables: str) -> DataFrame:
    """Per key on both sides: ``k, n_left, n_right, n_pairs``, to expose skew."""
    left, right = _sides(spark, tables)
    return ops.join_key_multiplicity(left.select("k"), right.select("k"), "k")


def join_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """One row: ``n_keys, n_pairs`` of the inner join, without producing its rows."""
    left, right = _sides(spark, tables)
    return ops.join_cardinality(left.select("k"), right.select("k"), "k")


def orders_lineitem_join(spark: SparkSession, tables: str) -> DataFrame:
    """``o_orderkey, o_custkey, l_linenumber, l_partkey`` of orders joined to their line items."""
    orders = read_table(spark, tables, "orders").select("o_orderkey", "o_custkey")
    items = read_table(spark, tables, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey")
    joined = orders.join(items, orders.o_orderkey == items.l_orderkey, "inner")
    return joined.select("o_orderkey", "o_custkey", "l_linenumber", "l_partkey")


JOIN_SKEW_REPORT_SQL = (
    "WITH m AS (" + JOIN_KEY_MULTIPLICITY_SQL + "), "
    "t AS (SELECT sum(n_pairs) AS pairs FROM m), "
    "r AS (SELECT count(*) AS rows FROM right_records WHERE k IS NOT NULL) "
    "SELECT CAST(row_number() OVER (ORDER BY n_pairs DESC, k) AS BIGINT) AS rank, k, n_left, n_right, n_pairs, "
    "n_pairs / t.pairs AS pair_share, n_right / r.rows AS right_share "
    "FROM m, t, r ORDER BY n_pairs DESC, k LIMIT 20"
)


def join_skew_report(spark: SparkSession, tables: str, top: int = 20) -> DataFrame:
    """The ``top`` keys by join output: ``rank, k, n_left, n_right, n_pairs, pair_share, right_share``.

    ``pair_share`` is the key's share of all join rows and ``right_share`` its
    share of the non-NULL right rows: the numbers that tell whether a key needs
    salting.  Per-key counts are aggregates; the two totals are scalars from
    small aggregates, and the ranking is a take-ordered of ``top`` rows.
    """
    from countwise.operators.ranking import top_k

    left, right = _sides(spark, tables)
    per_key = ops.join_key_multiplicity(left.select("k"), right.select("k"), "k")
    pairs = per_key.agg(F.sum("n_pairs")).first()[0] or 0
    right_rows = right.where(F.col("k").isNotNull()).count()
    ranked = top_k(per_key, top, value="n_pairs", tie="k")
    return ranked.select(
        "rank", "k", "n_left", "n_right", "n_pairs",
        (F.col("n_pairs") / F.lit(float(pairs) if pairs else None)).alias("pair_share"),
        (F.col("n_right") / F.lit(float(right_rows) if right_rows else None)).alias("right_share"),
    )


def _field(payload: str, name: str) -> Column:
    """The value of the first ``name=value`` field of a ``|``-separated payload, or NULL."""
    return F.try_element_at(F.regexp_extract_all(payload, F.lit(rf"(?:^|\|){name}=([^|]*)"), F.lit(1)), F.lit(1))


def amount_by_tier(spark: SparkSession, tables: str) -> DataFrame:
    """Event amounts per account tier over the inner join on ``k``: ``tier, n_pairs, amount``.

    An account's tier is a field of ``lv``, an event's amount a field of ``rv``; events
    without a readable amount still count as pairs.  Both sides are totalled per
    key before they meet, so a hot key never forms its pairs.
    """
    left, right = _sides(spark, tables)
    amt = _field("rv", "amt")
    readable = F.when(amt.rlike(r"\A-?[0-9]+\.[0-9]{2}\z"), amt.cast("decimal(38,2)"))
    accounts = left.where("k IS NOT NULL").groupBy("k", _field("lv", "tier").alias("tier")).agg(F.count(F.lit(1)).alias("_l"))
    events = right.where("k IS NOT NULL").groupBy("k").agg(F.count(F.lit(1)).alias("_r"), F.sum(readable).alias("_amount"))
    return accounts.join(events, on="k").groupBy("tier").agg(
        F.sum(F.col("_l") * F.col("_r")).alias("n_pairs"),
        F.sum(F.col("_amount") * F.col("_l").cast("decimal(20,0)")).cast("decimal(38,2)").alias("amount"),
    )


def join_rejects(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row that the inner join of ``left (k, lv)`` and ``right (k, rv)`` drops: ``side, k, payload, reason``.

    Rows without a key never reach the shuffle, however many they are.
    """

    def dropped(rows: DataFrame, other: DataFrame, side: str, payload: str) -> DataFrame:
        keys = other.where("k IS NOT NULL").select("k").distinct()
        unmatched = rows.where("k IS NOT NULL").join(keys, on="k", how="left_anti").withColumn("reason", F.lit("no_match"))
        both = unmatched.unionByName(rows.where("k IS NULL").withColumn("reason", F.lit("null_key")))
        return both.select(F.lit(side).alias("side"), "k", F.col(payload).alias("payload"), "reason")

    return dropped(left, right, "left", "lv").unionByName(dropped(right, left, "right", "rv"))


TRADE_BY_NATION_SQL = (
    "SELECT sn.n_name AS supplier_nation, cn.n_name AS customer_nation, CAST(year(l_shipdate) AS INTEGER) AS ship_year, "
    "count(*) AS n_items, sum(l_extendedprice * (1 - l_discount)) AS revenue FROM lineitem "
    "JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey JOIN supplier ON l_suppkey = s_suppkey "
    "JOIN nation cn ON c_nationkey = cn.n_nationkey JOIN nation sn ON s_nationkey = sn.n_nationkey GROUP BY 1, 2, 3"
)


def trade_by_nation(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue between each supplier's and customer's nation per year of shipping.

    ``supplier_nation, customer_nation, ship_year, n_items, revenue``.  Items are totalled per order, supplier and year
    before they meet any other table, and per pair of nations' keys before the names are looked up.
    """

    def table(name: str, *columns: str) -> DataFrame:
        return read_table(spark, tables, name).select(*columns)

    items = table("lineitem", "l_orderkey", "l_suppkey", "l_shipdate", "l_extendedprice", "l_discount").where(
        "l_orderkey IS NOT NULL AND l_suppkey IS NOT NULL"
    )
    items = items.groupBy("l_orderkey", "l_suppkey", F.year("l_shipdate").alias("ship_year")).agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(F.expr("l_extendedprice * (1 - l_discount)")).alias("revenue")
    )
    orders = table("orders", "o_orderkey", "o_custkey").join(table("customer", "c_custkey", "c_nationkey"), F.expr("o_custkey = c_custkey"))
    traded = items.join(orders, F.expr("l_orderkey = o_orderkey")).join(
        table("supplier", "s_suppkey", "s_nationkey"), F.expr("l_suppkey = s_suppkey")
    )
    key = ["s_nationkey", "c_nationkey", "ship_year"]
    totals = traded.groupBy(*key).agg(F.sum("n_items").alias("n_items"), F.sum("revenue").alias("revenue"))
    sellers = table("nation", "n_nationkey", "n_name").toDF("s_nationkey", "supplier_nation")
    buyers = table("nation", "n_nationkey", "n_name").toDF("c_nationkey", "customer_nation")
    named = totals.join(sellers, on="s_nationkey").join(buyers, on="c_nationkey")
    # Nations may share a name.
    return named.groupBy("supplier_nation", "customer_nation", "ship_year").agg(
        F.sum("n_items").alias("n_items"), F.sum("revenue").alias("revenue")
    )
