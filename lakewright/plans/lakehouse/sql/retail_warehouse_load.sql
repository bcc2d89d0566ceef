WITH loaded AS (
    SELECT 'date_dim' AS table_name, NULL::BIGINT AS partition_sk, [d_holiday] AS texts FROM date_dim
    UNION ALL SELECT 'outlets', NULL, [outlet_kind, outlet_name, outlet_city, outlet_state, outlet_zip] FROM outlets
    UNION ALL
    SELECT 'item_dim', NULL, [item_id, product_name, item_desc, category, item_class, brand, color, units] FROM item_dim
    UNION ALL
    SELECT 'shoppers', NULL, [full_name, email, address, phone_number, ssn, preferred_flag, home_city, home_county,
                              home_state, home_zip, gender, marital_status, education, credit_rating]
    FROM shoppers
    UNION ALL SELECT 'stock_levels', NULL, [] FROM stock_levels
    UNION ALL SELECT 'channel_returns', returned_date_sk, [channel] FROM channel_returns
    UNION ALL SELECT 'channel_sales', sold_date_sk, [channel] FROM channel_sales
)
SELECT table_name, partition_sk, count(*) AS row_count,
       coalesce(sum(list_sum([length(trim(each, ' ')) FOR each IN texts])), 0)::BIGINT AS text_chars
FROM loaded
GROUP BY ALL
