WITH totals AS (
    SELECT outlet_sk, customer_sk, sum(return_amt) AS total_return
    FROM channel_returns JOIN date_dim ON returned_date_sk = date_sk
    WHERE channel = 'store' AND d_year = 2000 AND outlet_sk IS NOT NULL
    GROUP BY ALL
), stores AS (
    SELECT outlet_sk, sum(total_return) AS returned, count(total_return) AS returners FROM totals GROUP BY ALL
)
SELECT outlet_sk, customer_sk, full_name, total_return, returned::DOUBLE / returners AS store_avg
FROM totals JOIN stores USING (outlet_sk) JOIN shoppers USING (customer_sk)
WHERE total_return * returners * 10 > returned * 12
