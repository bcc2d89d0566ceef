WITH lines AS (
    SELECT DISTINCT
        channel, order_number, item_sk, d_year,
        returns.channel IS NOT NULL AS returned,
        [channel, sales.outlet_sk::VARCHAR, quantity::VARCHAR, (promo_sk IS NOT NULL)::VARCHAR] AS features
    FROM channel_sales AS sales
    JOIN date_dim ON sold_date_sk = date_sk
    LEFT JOIN channel_returns AS returns USING (channel, order_number, item_sk)
), observed AS (
    SELECT * EXCLUDE (features), generate_subscripts(features, 1) AS feature, unnest(features) AS value FROM lines
), classes AS (
    SELECT count(*) FILTER (returned) AS all_returned, count(*) FILTER (NOT returned) AS all_kept
    FROM lines
    WHERE d_year < 2002
), counts AS (
    SELECT feature, value, count(*) FILTER (returned) AS returned_lines, count(*) FILTER (NOT returned) AS kept_lines
    FROM observed
    WHERE d_year < 2002
    GROUP BY ALL
), weights AS (
    SELECT
        channel, order_number, item_sk, returned,
        any_value(all_returned + 1)
            * product((coalesce(returned_lines, 0) + 1) / (all_returned + coalesce(kinds, 0) + 1)) AS if_returned,
        any_value(all_kept + 1)
            * product((coalesce(kept_lines, 0) + 1) / (all_kept + coalesce(kinds, 0) + 1)) AS if_kept
    FROM observed
    LEFT JOIN (SELECT feature, count(*) AS kinds FROM counts GROUP BY feature) USING (feature)
    LEFT JOIN counts ON counts.feature = observed.feature AND counts.value IS NOT DISTINCT FROM observed.value
    CROSS JOIN classes
    WHERE d_year = 2002
    GROUP BY ALL
)
SELECT channel, order_number, item_sk, returned, if_returned / (if_returned + if_kept) AS return_probability
FROM weights
