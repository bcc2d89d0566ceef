"""Declared schemas of the input tables, in Spark DDL."""

# Listed in warehouse load order, smallest table first.
RETAIL_SCHEMAS = {
    "date_dim": """
        date_sk bigint, d_date date, d_year int, d_qoy int, d_moy int, d_dom int, d_dow int, d_week_seq int,
        d_month_seq int, d_holiday string""",
    "outlets": """
        outlet_sk bigint, outlet_kind string, outlet_name string, outlet_city string, outlet_state string,
        outlet_zip string, floor_sq_ft int""",
    "item_dim": """
        item_sk bigint, item_id string, product_name string, item_desc string, category string, item_class string,
        brand string, manufact_id bigint, color string, units string, current_price decimal(7,2)""",
    "shoppers": """
        customer_sk bigint, full_name string, email string, address string, phone_number string, ssn string,
        preferred_flag string, birth_year int, home_city string, home_county string, home_state string,
        home_zip string, gender string, marital_status string, education string, credit_rating string,
        household struct<buy_potential:string,dep_count:int,vehicle_count:int,income_lower:int,income_upper:int>""",
    "stock_levels": "item_sk bigint, warehouse_sk bigint, date_sk bigint, quantity_on_hand int",
    "channel_returns": """
        order_number bigint, item_sk bigint, channel string, returned_date_sk bigint, customer_sk bigint,
        outlet_sk bigint, reason_sk bigint, return_quantity int, return_amt decimal(7,2), refunded_cash decimal(7,2),
        net_loss decimal(7,2)""",
    "channel_sales": """
        order_number bigint, item_sk bigint, channel string, sold_date_sk bigint, sold_second int,
        ship_date_sk bigint, customer_sk bigint, outlet_sk bigint, warehouse_sk bigint, promo_sk bigint, quantity int,
        wholesale_cost decimal(7,2), list_price decimal(7,2), sales_price decimal(7,2), ext_discount_amt decimal(7,2),
        ext_sales_price decimal(7,2), coupon_amt decimal(7,2), ext_ship_cost decimal(7,2), net_paid decimal(7,2),
        net_profit decimal(7,2)""",
}

ORDER_SCHEMAS = {
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
}

LAKE_SCHEMAS = {
    "bucket_objects": """
        object_name string, bucket string, content_type string, etag string, is_dir boolean,
        last_modified timestamp_ntz, metadata string, owner_id string, owner_name string, size_bytes bigint,
        storage_class string, tags string, version_id string, retain_until timestamp_ntz, legal_hold boolean,
        content binary""",
    "bucket_events": "event_id bigint, event_ts timestamp_ntz, payload string",
    "trip_topic": "msg_offset bigint, topic_partition int, msg_ts timestamp_ntz, msg_key binary, msg_value binary",
    "request_log": """
        suite_run bigint, config string, phase string, start_ms bigint, elapsed_ms bigint, request_label string,
        success string, response_message string""",
    "model_completions": """
        completion_id bigint, question_id bigint, question string, worked_answer string, completion_text string""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "office_files": "file_id bigint, object_name string, content_type string, metadata string, content binary",
    "subword_vocab": "token_id bigint, token string",
}

TABLE_SCHEMAS = RETAIL_SCHEMAS | ORDER_SCHEMAS | LAKE_SCHEMAS
