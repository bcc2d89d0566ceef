"""Tests for retail reports: threshold boundaries, data skew, physical plans and resuming the report suite."""

import random
import re
import shutil
from datetime import date
from decimal import Decimal

import pytest

from lakewright.plans.retail import customers, items, logistics, returns, sales
from lakewright.plans.retail.suite import REPORTS, run_reports
from lakewright.sources.commits import read_committed_table
from lakewright.sources.schemas import RETAIL_SCHEMAS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    read_records,
    write_tables,
)

JOBS_WITH_MEAN_COMPARISON = (
    "excess_discount",
    "high_returners",
    "monthly_outliers",
    "quarterly_maker_outliers",
    "returned_color_spend",
    "slow_items",
    "state_high_returners",
)


@pytest.fixture(scope="module")
def day_key(tiny):
    keys_by_date = {
        day["d_date"]: day["date_sk"] for day in read_records(tiny, "date_dim")
    }
    return lambda *date_parts: keys_by_date[date(*date_parts)]


@pytest.fixture
def warehouse(tmp_path, tiny):
    """Return a factory that writes a source with the sample `date_dim` and the given rows. Other tables are empty."""

    def build_source(**tables):
        return write_tables(
            tmp_path,
            **dict.fromkeys(RETAIL_SCHEMAS, ()) | {"date_dim": date_dim_rows} | tables,
        )

    date_dim_rows = read_records(tiny, "date_dim")
    return build_source


@pytest.fixture(scope="module")
def hostile(tmp_path_factory, small):
    """Write a variant of the sample warehouse with low-cardinality amounts to force ties and exact threshold matches.

    It also has negative amounts, a fourth channel, a hot customer key on a third of the line items, and heavily
    duplicated sales rows.
    """
    source_dir = tmp_path_factory.mktemp("hostile")
    rng = random.Random(11)
    for name in ("date_dim", "outlets", "shoppers", "stock_levels"):
        shutil.copyfile(f"{small}/{name}.parquet", source_dir / f"{name}.parquet")

    def inject_edge_cases(table_name):
        rows = {
            (row["channel"], row["order_number"], row["item_sk"]): row
            for row in read_records(small, table_name)
        }
        for row in rows.values():
            for column, value in row.items():
                if isinstance(value, Decimal):
                    row[column] = rng.choice(
                        [None, *map(Decimal, (-10, 0, 10, 10, 25, 60, 100, 150))]
                    )
                elif column.endswith("quantity"):
                    row[column] = rng.choice([None, -1, 0, 1, 8, 20, 100])
            row["customer_sk"] = (
                1 if row["order_number"] % 3 == 0 else row["customer_sk"]
            )
            row["channel"] = (
                f"{row['channel']} kiosk"
                if row["order_number"] % 17 == 0
                else row["channel"]
            )
        return list(rows.values())

    sales_rows = inject_edge_cases("channel_sales")
    return_rows = inject_edge_cases("channel_returns")
    returned_keys = {
        (row["channel"], row["order_number"], row["item_sk"])
        for row in return_rows[::40]
    }
    duplicates = [
        row
        for row in sales_rows
        if (row["channel"], row["order_number"], row["item_sk"]) in returned_keys
    ]
    return write_tables(
        source_dir,
        channel_sales=sales_rows + duplicates * 300,
        channel_returns=return_rows,
        item_dim=[
            item for item in read_records(small, "item_dim") if item["item_sk"] % 13
        ],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql_on_edge_cases_at_scale(spark, hostile, name):
    assert assert_matches_sql(spark, REPORTS[name], hostile) > 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_avoids_unscalable_operators_on_large_inputs(spark, tiny, name):
    assert not re.search(
        "Cartesian|NestedLoop|BroadcastExchange|Python",
        physical_plan(REPORTS[name](spark, tiny)),
    )


def test_predicate_pushdown_and_column_pruning(spark, tiny):
    plan = physical_plan(sales.brand_sales(spark, tiny, month=3))
    assert "EqualTo(channel,store)" in plan and "EqualTo(d_moy,3)" in plan
    assert "coupon_amt" not in plan and "ssn" not in plan


def test_high_returners_excludes_customer_at_exact_threshold(spark, warehouse, day_key):
    def make_return(outlet, customer, amount):
        keys = {"channel": "store", "order_number": outlet, "item_sk": customer or 0}
        return_fields = {
            "returned_date_sk": day_key(2000, 5, 5),
            "return_amt": Decimal(amount),
        }
        return keys | return_fields | {"outlet_sk": outlet, "customer_sk": customer}

    rows = [
        make_return(1, 1, "0.36"),
        make_return(1, None, "0.24"),
        make_return(2, 1, "0.37"),
        make_return(2, 99, "0.24"),
    ]
    source = warehouse(
        channel_returns=rows, shoppers=[{"customer_sk": 1, "full_name": "A"}]
    )
    assert_rows(
        returns.high_returners(spark, source), [(2, 1, "A", Decimal("0.37"), 0.305)]
    )
    assert returns.high_returners(spark, source, factor=Decimal("1.1")).count() == 2
    assert returns.high_returners(spark, source, year=2001).isEmpty()


@pytest.mark.parametrize("name", JOBS_WITH_MEAN_COMPARISON)
def test_thresholds_are_not_rounded_to_cents(spark, warehouse, day_key, name):
    """Amounts of a few cents in small groups put many rows within half a cent of their threshold."""
    rng = random.Random(6)
    date_keys = [
        day_key(year, month, 28)
        for year in (1998, 1999, 2000, 2002)
        for month in (1, 2, 3, 4, 5)
    ]

    def make_row(order, amount_cols, date_col):
        keys = {
            "order_number": order,
            "channel": ("store", "web")[order % 2],
            "item_sk": order % 401,
        }
        foreign_keys = {
            "outlet_sk": rng.randrange(150),
            "customer_sk": rng.randrange(900),
        }
        amounts = {column: Decimal(rng.randrange(12)) / 100 for column in amount_cols}
        return keys | foreign_keys | amounts | {date_col: rng.choice(date_keys)}

    item = {"item_id": "i", "category": "c", "brand": "b", "color": "pale"}
    source = warehouse(
        channel_sales=[
            make_row(n, ["sales_price", "ext_discount_amt", "net_paid"], "sold_date_sk")
            for n in range(9000)
        ],
        channel_returns=[
            make_row(n, ["return_amt"], "returned_date_sk") for n in range(4000)
        ],
        item_dim=[item | {"item_sk": key, "manufact_id": key} for key in range(401)],
        shoppers=[
            {"customer_sk": key, "home_state": str(key % 150)} for key in range(900)
        ],
    )
    assert assert_matches_sql(spark, REPORTS[name], source) > 0


def test_stock_volatility_excludes_coefficient_of_variation_equal_to_one(
    spark, warehouse, day_key
):
    def make_stock_rows(item, quantities):
        return [
            {
                "item_sk": item,
                "warehouse_sk": 1,
                "date_sk": day_key(2001, month, day),
                "quantity_on_hand": quantity,
            }
            for month in (1, 2, 4)
            for day, quantity in enumerate(quantities, 1)
        ]

    source = warehouse(
        stock_levels=make_stock_rows(1, [0, 7, 14])
        + make_stock_rows(2, [0, 7, 15, None])
        + make_stock_rows(3, [0, 0])
    )
    assert_rows(
        logistics.stock_volatility(spark, source).select("item_sk", "d_moy"), [(2, 1)]
    )


def test_return_rebuy_counts_matches_without_join_fan_out(spark, warehouse, day_key):
    line = {
        "order_number": 1,
        "item_sk": 1,
        "customer_sk": 1,
        "outlet_sk": 1,
        "sold_date_sk": day_key(2000, 2, 1),
    }
    num_copies = 50_000
    source = warehouse(
        channel_sales=[
            line | {"channel": "store", "quantity": 3},
            line | {"channel": "catalog"},
        ]
        * num_copies,
        channel_returns=[
            line
            | {
                "channel": "store",
                "returned_date_sk": day_key(2000, 9, 30),
                "return_quantity": 2,
            }
        ],
    )
    assert_rows(
        returns.return_rebuy(spark, source),
        [(2000, 1, 1, num_copies**2, 3.0, 0.0, 2.0, 0.0, None, None)],
    )


def test_best_worst_items_returns_all_pairs_for_tied_ranks(spark, warehouse):
    profits = {1: 9, 2: 9, 3: 5, 4: 1}
    sales_rows = [
        {
            "channel": "store",
            "order_number": 1,
            "outlet_sk": 1,
            "item_sk": item,
            "net_profit": Decimal(profit),
        }
        for item, profit in profits.items()
    ]
    source = warehouse(
        channel_sales=sales_rows,
        item_dim=[{"item_sk": item, "item_id": "i"} for item in profits],
    )
    pairs_df = items.best_worst_items(spark, source).select(
        "item_rank", "best_item_sk", "worst_item_sk"
    )
    assert_rows(pairs_df, [(1, 1, 4), (1, 2, 4), (3, 3, 1), (3, 3, 2)])


def test_stock_rollup_averages_raw_rows_not_group_means(spark, warehouse, day_key):
    counts = [
        (1, 2000, 10),
        (1, 2000, 20),
        (1, 2000, None),
        (2, 2000, 60),
        (2, 2001, 999),
        (3, 2000, 999),
    ]
    source = warehouse(
        stock_levels=[
            {"item_sk": item, "date_sk": day_key(year, 1, 1), "quantity_on_hand": count}
            for item, year, count in counts
        ],
        item_dim=[
            {"item_sk": 1, "product_name": "p", "brand": "b"},
            {"item_sk": 2, "product_name": "p"},
        ],
    )
    brand_rows = [
        (depth, "p", *stats)
        for depth in (2, 3, 4)
        for stats in [("b", 2, 15.0), (None, 1, 60.0)]
    ]
    expected = [(0, None, None, 3, 30.0), (1, "p", None, 3, 30.0), *brand_rows]
    assert_rows(
        logistics.stock_rollup(spark, source).drop("item_class", "category"), expected
    )


def test_channel_growth_requires_web_growth_strictly_above_store_growth(
    spark, warehouse, day_key
):
    spends = {
        1: (10, 20, 10, 30),
        2: (3, 1, 6, 2),
        3: (0, 5, 1, 9),
        4: (10, 30, 10, 20),
        9: (10, 20, 10, 30),
    }
    periods = [
        (channel, day_key(year, 6, 1))
        for channel in ("store", "web")
        for year in (2001, 2002)
    ]
    sales_rows = [
        {
            "customer_sk": customer,
            "channel": channel,
            "sold_date_sk": date_sk,
            "net_paid": Decimal(paid),
        }
        for customer, amounts in spends.items()
        for (channel, date_sk), paid in zip(periods, amounts)
    ]
    source = warehouse(
        channel_sales=sales_rows, shoppers=[{"customer_sk": key} for key in range(1, 5)]
    )
    assert_rows(
        customers.customer_channel_growth(spark, source), [(1, None, 2.0, 3.0, None)]
    )


def test_returns_offset_only_matching_sales_lines(spark, warehouse, day_key):
    amounts = {
        "sales_price": Decimal(20),
        "ext_sales_price": Decimal(100),
        "net_profit": Decimal(30),
    }
    line = {
        "item_sk": 1,
        "channel": "store",
        "quantity": 5,
        "sold_date_sk": day_key(2000, 9, 22),
    } | amounts
    refund = {
        "return_quantity": 2,
        "return_amt": Decimal(40),
        "net_loss": Decimal(12),
        "reason_sk": 7,
    }
    source = warehouse(
        channel_sales=[
            *[line | {"order_number": 1, "outlet_sk": 4}] * 2,
            line | {"order_number": 1, "channel": "web"},
        ],
        channel_returns=[line | {"order_number": order} | refund for order in (1, 2)],
        item_dim=[{"item_sk": 1, "current_price": Decimal(51)}],
    )
    outlet_rows = [(2, "store", 4, 200, 80, 36), (2, "web", None, 100, 0, 30)]
    totals = [
        (1, "store", None, 200, 80, 36),
        (1, "web", None, 100, 0, 30),
        (0, None, None, 300, 80, 66),
    ]
    assert_rows(returns.channel_profit_rollup(spark, source), outlet_rows + totals)
    assert_rows(returns.net_sales_after_returns(spark, source), [(7, None, 2, 120)])


def test_demographic_matching_is_null_safe(spark, warehouse):
    in_band = {
        "household": {"income_lower": 40_000, "income_upper": 50_000},
        "marital_status": "S",
    }
    returner = {"customer_sk": 2, "marital_status": "S"}
    shoppers = [
        in_band | {"customer_sk": 1},
        returner,
        in_band | {"customer_sk": 3, "gender": "F"},
    ]
    source = warehouse(
        shoppers=shoppers, channel_returns=[{"channel": "store", "customer_sk": 2}]
    )
    assert_rows(customers.income_band_customers(spark, source), [(1, None, None, 1)])


def test_color_totals_include_all_item_revisions_and_category_sales_keep_null_group(
    spark, warehouse, day_key
):
    revisions = [
        (1, "a", "navy", "Books"),
        (2, "a", "red", None),
        (3, "b", "red", None),
    ]
    line = {"sold_date_sk": day_key(2001, 2, 1), "ext_sales_price": Decimal(5)}
    source = warehouse(
        channel_sales=[
            line | {"item_sk": item, "channel": channel}
            for item in (1, 2, 3)
            for channel in ("store", "web")
        ],
        item_dim=[
            dict(zip(("item_sk", "item_id", "color", "category"), revision))
            for revision in revisions
        ],
    )
    assert_rows(sales.color_channel_totals(spark, source), [("a", 10, None, 10, 20)])
    assert_rows(
        sales.category_month_sales(spark, source, year=2001, month=2),
        [("Books", 1, 5), (None, 2, 10)],
    )


def test_quantity_band_stats_includes_empty_bands(spark, warehouse):
    assert_rows(
        sales.quantity_band_stats(spark, warehouse()),
        [(band, 0, 0, 0, None, None) for band in range(1, 6)],
    )


def test_suite_reruns_only_unfinished_reports(spark, tiny, tmp_path):
    def failing_report(spark, source):
        raise RuntimeError("made to fail")

    def run_suite(second_report):
        reports = {"first": sales.brand_sales, "second": second_report}
        return run_reports(spark, tiny, str(tmp_path), reports).select(
            "report", "status", "row_count", "error"
        )

    brand_rows = sales.brand_sales(spark, tiny).collect()
    failure = ("second", "failed", None, "RuntimeError: made to fail")
    assert_rows(
        run_suite(failing_report),
        [("first", "finished", len(brand_rows), None), failure],
    )
    resumed_df = run_suite(sales.quantity_band_stats)
    assert_rows(
        resumed_df,
        [("first", "skipped", len(brand_rows), None), ("second", "finished", 5, None)],
    )
    assert_rows(read_committed_table(spark, f"{tmp_path}/reports/first"), brand_rows)
    assert read_committed_table(spark, f"{tmp_path}/run_log").count() == 4
