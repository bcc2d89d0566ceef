"""Sales mart tests: idempotent builds, a view that reflects its base table, and reports."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakewright.operators import layout
from lakewright.plans.mart import build, reports
from lakewright.session import create_small_df
from lakewright.sources.schemas import ORDER_SCHEMAS
from lakewright.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parquet_file_mtimes,
    read_records,
    settings,
    write_tables,
)


def test_rerunning_build_leaves_existing_tables_unchanged(
    spark, tiny, small, namespace
):
    initial_df = build.sales_mart_build(spark, tiny, mart=namespace)
    summary = build.revenue_summary_table(spark, tiny, mart=namespace).collect()
    mtimes_before = parquet_file_mtimes(namespace.location)
    assert (
        build.sales_mart_build(spark, small, mart=namespace).count()
        == initial_df.count()
    )
    assert_rows(build.revenue_summary_table(spark, small, mart=namespace), summary)
    assert parquet_file_mtimes(namespace.location) == mtimes_before


def test_view_reflects_appends_and_rounds_half_away_from_zero(spark, tiny, namespace):
    schema = "order_id bigint, region string, status string, amount decimal(15,2)"

    def append_orders(region, *amounts, status="F"):
        rows = [(1, region, status, amount and Decimal(amount)) for amount in amounts]
        namespace.append("orders", create_small_df(spark, rows, schema))

    namespace.create("orders", schema)
    append_orders("north", "0.01", "0.02", None)
    append_orders("south", "-0.01", "-0.02")
    append_orders("north", "5.00", status="O")
    view_df = build.region_revenue_view(spark, tiny, mart=namespace)
    north = ("north", 3, Decimal("0.03"), Decimal("0.02"))
    south = ("south", 2, Decimal("-0.03"), Decimal("-0.02"))
    assert_rows(view_df, [(*north, None), (*south, None)])
    append_orders(None, "20.00")
    null_region = (None, 1, Decimal(20), Decimal(20), Decimal(100))
    assert_rows(
        namespace.read("region_revenue"),
        [(*north, Decimal("0.2")), (*south, Decimal("-0.2")), null_region],
    )


def test_tier_table_has_one_row_per_customer(spark, tmp_path, namespace):
    spend_by_customer = {
        1: Decimal(3000),
        2: Decimal("3000.01"),
        3: None,
        None: Decimal(1),
    }
    order = {"channel": "web", "order_number": 1}
    line_items = [
        order | {"customer_sk": key, "net_paid": paid}
        for key, paid in spend_by_customer.items()
    ]
    build.customer_tier_revenue(
        spark, write_tables(tmp_path, channel_sales=line_items), mart=namespace
    )
    tiers_df = namespace.read("customer_tiers").select("customer_sk", "tier")
    assert_rows(tiers_df, [(1, "Silver"), (2, "Gold"), (3, "Bronze")])


def test_leaderboard_ranks_ties_equally_and_nulls_last(spark, tmp_path):
    prices = {1: 5.0, 2: 5.0, 3: 1.0, 4: None, 5: float("nan"), 99: 9.0}
    source = write_tables(
        tmp_path,
        supplier=[{"s_suppkey": key} for key in range(1, 7)],
        lineitem=[
            {"l_orderkey": 1, "l_suppkey": key, "l_extendedprice": price}
            for key, price in prices.items()
        ],
    )
    ranks_df = reports.rep_leaderboard(spark, source).select(
        "s_suppkey", "revenue_rank"
    )
    assert_rows(ranks_df, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 4)])


def test_top_orders_are_unchanged_with_too_few_candidates(spark, tables):
    assert_rows(
        reports.top_orders(spark, tables, contenders=3),
        reports.top_orders(spark, tables),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [build.sales_mart_build, build.revenue_summary_table, reports.top_orders]
)
def test_duplicate_and_orphaned_line_items_at_scale(spark, tiny, tmp_path, job):
    tables = {name: read_records(tiny, name) for name in ORDER_SCHEMAS}
    line_item = tables["lineitem"][0]
    tables["lineitem"] += [
        line_item,
        line_item | {"l_partkey": None, "l_extendedprice": 1e9},
    ] * 1500
    assert_matches_sql(spark, job, write_tables(tmp_path, **tables))


@pytest.mark.parametrize("orders", [2000, 8000])
def test_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch, orders
):
    monkeypatch.setattr(layout, "TASK_ROWS", 500, raising=False)
    populated_tables = {
        "lineitem": [
            {"l_orderkey": n // 3, "l_partkey": n % 2000, "l_extendedprice": 0.5}
            for n in range(3 * orders)
        ],
        "orders": [{"o_orderkey": key, "o_custkey": key} for key in range(orders)],
        "part": [{"p_partkey": key, "p_type": "AB"[key % 2]} for key in range(1900)],
    }
    source = write_tables(
        tmp_path, **dict.fromkeys(ORDER_SCHEMAS, ()) | populated_tables
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        sales_df = build._denormalize_sales(
            spark, source, load_table(spark, source, "lineitem")
        )
        assert (
            max(
                row_count
                for _, row_count in sales_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            <= 750
        )
        assert assert_matches_sql(spark, build.revenue_summary_table, source) == 3


def test_reports_read_stored_mart_and_include_unknown_products(
    spark, tmp_path, namespace
):
    keys = [(1, 1), (1, 3), (9, 1)]
    line_items = [
        {"l_orderkey": order, "l_partkey": part, "l_extendedprice": 10.0 * part}
        for order, part in keys
    ]
    parts = [{"p_partkey": 1, "p_name": "p", "p_type": "A"}]
    populated_tables = {
        "lineitem": line_items,
        "orders": [{"o_orderkey": 1}],
        "part": parts,
    }
    source = write_tables(
        tmp_path, **dict.fromkeys(ORDER_SCHEMAS, ()) | populated_tables
    )
    shares_df = reports.category_revenue_share(spark, source, mart=namespace)
    assert_rows(
        shares_df, [("A", 1, 10, "$10.00", 10, 25), (None, 1, 30, "$30.00", 30, 75)]
    )
    report_options = {"dimension": "order_id", "where": "total_amount > 10"}
    high_value_df = reports.sales_by_dimension(
        spark, "/nowhere", mart=namespace, **report_options
    )
    assert_rows(high_value_df, [("order_id", "1", 1, 30, 30)])
    assert_rows(
        reports.selected_sales(
            spark, "/nowhere", mart=namespace, where="category = 'A'"
        ),
        [(None, "p", 10)],
    )
