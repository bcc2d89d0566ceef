WITH period AS (
    SELECT customer_sk, channel FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk
    WHERE d_year = 2002 AND d_moy <= 4 AND customer_sk IS NOT NULL
), store_customers AS (
    SELECT *, customer_sk IN (SELECT customer_sk FROM period WHERE channel IN ('catalog', 'web')) AS remote
    FROM shoppers WHERE customer_sk IN (SELECT customer_sk FROM period WHERE channel = 'store')
)
SELECT gender, marital_status, education, count(*) AS customers, count(*) FILTER (remote) AS also_remote,
       count(*) FILTER (NOT remote) AS store_only, avg(household.dep_count) AS avg_dependants
FROM store_customers
GROUP BY ALL
