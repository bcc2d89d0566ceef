"""Boundary-case tests for retail reports, using small inputs and hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql.types import DataType, DecimalType

from lakewright.plans.retail import customers, items, logistics, sales, trends
from lakewright.sources.schemas import RETAIL_SCHEMAS
from tests.support import assert_rows, read_records, write_tables


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [
        common_fields | dict(zip(columns.split(), row, strict=True)) for row in values
    ]


@pytest.fixture
def check(spark, tmp_path, tiny):
    """Return a helper that asserts a report's output. It maps input dates to surrogate keys and fills in order numbers."""
    date_dim = read_records(tiny, "date_dim")
    order_numbers = count(1000)
    date_keys = {day["d_date"]: day["date_sk"] for day in date_dim}

    def prepare_records(table, records):
        schema = DataType.fromDDL(RETAIL_SCHEMAS[table])
        decimal_columns = {
            field.name for field in schema if isinstance(field.dataType, DecimalType)
        }
        for record in records:
            row = {
                name: date_keys.get(value, value)
                for name, value in record.items()
                if value is not None
            }
            yield {"order_number": next(order_numbers)} | row | {
                name: Decimal(row[name]) for name in decimal_columns & set(row)
            }

    def assert_report(report, expected, **tables):
        records_by_table = {
            table: prepare_records(table, tables.get(table, ()))
            for table in RETAIL_SCHEMAS
        }
        assert_rows(
            report(
                spark,
                write_tables(tmp_path, **records_by_table | {"date_dim": date_dim}),
            ),
            expected,
        )

    return assert_report


def test_class_revenue_share_is_computed_across_categories(check):
    start_date = date(1999, 2, 22)
    end_date = date(1999, 3, 24)
    sales_rows = (
        (1, start_date, 10),
        (2, end_date, 20),
        (3, end_date, 90),
        (3, end_date + timedelta(1), 7),
        (4, start_date, 7),
        (5, start_date, 0),
    )
    item_rows = (
        (1, "a", "Books", "x"),
        (2, "a", "Books", "x"),
        (3, "b", "Home", "x"),
        (4, "c", "Music", "x"),
    )
    shares = (
        ("Books", "x", "a", 30, 25.0),
        ("Home", "x", "b", 90, 75.0),
        ("Home", None, "d", 0, None),
    )
    check(
        sales.class_revenue_share,
        [("web", *share) for share in shares],
        channel_sales=rows(
            "item_sk sold_date_sk ext_sales_price", *sales_rows, channel="web"
        ),
        item_dim=rows(
            "item_sk item_id category item_class", *item_rows, (5, "d", "Home", None)
        ),
    )


def test_excess_discount_excludes_discount_equal_to_threshold(check):
    discounts = (1, 13), (1, 7), (1, None), (2, 14), (2, 14), (2, 0)
    check(
        items.excess_discount,
        [("web", None, 2, 28)],
        channel_sales=rows(
            "item_sk ext_discount_amt",
            *discounts,
            channel="web",
            sold_date_sk=date(2000, 4, 26)
        ),
        item_dim=rows("item_sk manufact_id", (1, 5), (2, None)),
    )


def test_unmatched_items_count_toward_store_average_but_are_not_reported_as_slow(check):
    prices = [(1, 4), (1, 6), (2, 11), (3, 1), (4, 378)]
    common_fields = {"channel": "store", "outlet_sk": 8, "quantity": 9}
    check(
        items.slow_items,
        [(8, 1, "p", None, 10, 100.0)],
        channel_sales=rows(
            "item_sk sales_price",
            *prices,
            sold_date_sk=date(1998, 6, 1),
            **common_fields
        ),
        item_dim=rows("item_sk product_name", (1, "p"), (2, "q")),
    )


def test_delay_bands_buckets_delays_and_matches_returns_on_customer(check):
    sold_date = date(2000, 6, 1)
    common_fields = {"channel": "web", "item_sk": 1}
    shipments = enumerate(
        sold_date + timedelta(delay) for delay in (-1, 30, 31, 90, 120, 121)
    )
    check(
        logistics.delay_bands,
        [("ship", "web", None, 2, 1, 1, 1, 1), ("return", "web", None, 0, 0, 1, 0, 0)],
        channel_sales=rows(
            "order_number ship_date_sk",
            *shipments,
            (9, None),
            sold_date_sk=sold_date,
            customer_sk=1,
            **common_fields
        ),
        channel_returns=rows(
            "order_number customer_sk",
            (0, 2),
            (9, 1),
            returned_date_sk=sold_date + timedelta(61),
            **common_fields
        ),
    )


def test_split_shipment_detection_includes_lines_outside_date_range(check):
    in_range = date(2002, 4, 2)
    out_of_range = date(2002, 4, 3)
    sales_rows = (
        (1, 1, 7, in_range),
        (1, 2, 8, out_of_range),
        (2, 1, 7, in_range),
        (2, 2, 8, in_range),
        (3, 1, 7, in_range),
    )
    common_fields = {"channel": "web", "ext_ship_cost": 2, "net_profit": -5}
    check(
        logistics.split_shipments,
        [("web", False, 1, 2, -5), ("web", True, 1, 4, -10)],
        channel_sales=rows(
            "order_number item_sk warehouse_sk ship_date_sk",
            *sales_rows,
            (3, 2, None, in_range),
            **common_fields
        ),
        channel_returns=rows(
            "channel order_number item_sk",
            ("web", 2, 8),
            ("web", 2, 9),
            ("catalog", 1, 1),
        ),
    )


def test_stock_ratio_bounds_are_inclusive(check):
    before = date(2000, 3, 10)
    after = date(2000, 3, 11)
    levels = {1: (3, 2), 2: (2, 3), 3: (300, 199), 4: (None, 0)}
    stock_rows = [
        (warehouse_sk, *snapshot)
        for warehouse_sk, quantities in levels.items()
        for snapshot in zip((1, 2), (before, after), quantities)
    ]
    check(
        logistics.stock_before_after,
        [(1, "a", 3, 2), (2, "a", 2, 3)],
        stock_levels=rows("warehouse_sk item_sk date_sk quantity_on_hand", *stock_rows),
        item_dim=rows("item_sk item_id", (1, "a"), (2, "a")),
    )


def test_stocked_items_requires_same_snapshot_to_match_date_and_quantity(check):
    in_range = date(2000, 4, 1)
    out_of_range = date(2000, 4, 2)
    stock_rows = (
        (1, in_range, 100),
        (1, in_range, 500),
        (2, in_range, 501),
        (2, out_of_range, 200),
        (3, in_range, 200),
        (4, in_range, 200),
    )
    check(
        logistics.stocked_items,
        [(1, "a", None, 98)],
        stock_levels=rows("item_sk date_sk quantity_on_hand", *stock_rows),
        channel_sales=rows(
            "item_sk channel", *((item, "catalog") for item in (1, 1, 2, 4)), (3, "web")
        ),
        item_dim=rows(
            "item_sk current_price", (1, 98), (2, 70), (3, 70), (4, 99), item_id="a"
        ),
    )


def test_sales_row_is_counted_once_per_null_key(check):
    sales_rows = (
        ("web", None, None, 1),
        ("web", None, 404, None),
        ("store", 404, 404, None),
    )
    common_fields = {
        "item_sk": 1,
        "sold_date_sk": date(2000, 4, 1),
        "ext_sales_price": 3,
    }
    null_counts = {"customer_sk": 2, "outlet_sk": 1, "warehouse_sk": 1}
    check(
        sales.null_key_sales,
        [
            ("web", key, 2000, 2, None, null_count, 3 * null_count)
            for key, null_count in null_counts.items()
        ],
        channel_sales=rows(
            "channel customer_sk outlet_sk warehouse_sk", *sales_rows, **common_fields
        ),
        item_dim=[{"item_sk": 1}],
    )


def test_channel_overlap_counts_distinct_days_and_items(check):
    start_date = date(2000, 1, 1)
    end_date = date(2000, 12, 31)
    first_customer_sales = (
        (1, start_date, 1, "store"),
        (1, start_date, 1, "catalog"),
        (1, start_date, 2, "web"),
        (1, end_date, 2, "store"),
    )
    other_sales = (
        (2, start_date, 3, "catalog"),
        (2, start_date, 4, "store"),
        (None, start_date, 1, "store"),
        (3, date(2001, 1, 1), 1, "store"),
    )
    sales_rows = rows(
        "customer_sk sold_date_sk item_sk channel",
        *first_customer_sales,
        *first_customer_sales,
        *other_sales
    )
    check(customers.channel_overlap, [(1, 1, 2, 1, 1)], channel_sales=sales_rows)


def test_running_totals_are_forward_filled_and_never_decrease(check):
    daily_sales = ("web", 5), ("store", 3), ("web", -4), ("store", 2), ("web", 6)
    sales_rows = [
        (date(2000, 1, day), *sale) for day, sale in enumerate(daily_sales, 1)
    ]
    check(
        trends.cumulative_crossover,
        [
            (1, date(2000, 1, 2), 5, 3),
            (1, date(2000, 1, 3), 5, 3),
            (1, date(2000, 1, 5), 7, 5),
        ],
        channel_sales=rows("sold_date_sk channel sales_price", *sales_rows, item_sk=1),
    )


def test_promotion_share_at_morning_and_evening_boundaries(check):
    sales_rows = (
        (8 * 3600, 1, 10),
        (10 * 3600 - 1, None, 20),
        (10 * 3600, None, 10),
        (21 * 3600 - 1, 1, None),
    )
    common_fields = {"channel": "store", "item_sk": 1, "sold_date_sk": date(2000, 1, 1)}
    check(
        sales.promotion_share,
        [("store", 2000, None, 40, 10, 25.0, 2.0)],
        channel_sales=rows(
            "sold_second promo_sk ext_sales_price", *sales_rows, **common_fields
        ),
        item_dim=[{"item_sk": 1}],
    )
