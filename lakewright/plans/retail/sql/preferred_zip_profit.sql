WITH preferred AS (
    SELECT left(home_zip, 5) AS zip FROM shoppers WHERE preferred_flag = 'Y' GROUP BY zip HAVING count(*) > 10
), per_zip AS (
    SELECT outlet_sk, zip, sum(net_profit) AS zip_profit
    FROM channel_sales
    JOIN date_dim ON sold_date_sk = date_sk
    JOIN outlets USING (outlet_sk)
    JOIN preferred ON left(outlet_zip, 2) = left(zip, 2)
    WHERE channel = 'store' AND d_year = 1998 AND d_qoy = 2
    GROUP BY ALL
)
SELECT outlet_sk, count(*) AS matching_zips, max(zip_profit) AS profit, sum(zip_profit) AS weighted_profit
FROM per_zip
GROUP BY ALL
