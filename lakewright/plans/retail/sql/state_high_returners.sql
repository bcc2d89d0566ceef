WITH totals AS (
    SELECT channel, customer_sk, full_name, home_state, sum(return_amt) AS total_return
    FROM channel_returns JOIN date_dim ON returned_date_sk = date_sk JOIN shoppers USING (customer_sk)
    WHERE channel IN ('catalog', 'web') AND d_year = 2002 AND home_state IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg(total_return::DOUBLE) OVER peers AS state_avg
FROM totals
WINDOW peers AS (PARTITION BY channel, home_state)
QUALIFY total_return * 10 * count(total_return) OVER peers > 12 * sum(total_return) OVER peers
