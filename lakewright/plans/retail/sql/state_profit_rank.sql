WITH profits AS (
    SELECT (2 - bit_count(grouping(outlet_state, outlet_city)))::INT AS depth, outlet_state, outlet_city,
           sum(net_profit) AS profit
    FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk JOIN outlets USING (outlet_sk)
    WHERE channel = 'store' AND d_year = 2000
    GROUP BY ROLLUP (outlet_state, outlet_city)
    HAVING count(*) > 0
)
SELECT *, rank() OVER (
    PARTITION BY depth, CASE WHEN depth = 2 THEN outlet_state END ORDER BY profit DESC NULLS LAST) AS profit_rank
FROM profits
