SELECT outlet_sk, marital_status, education, household.income_lower AS income_lower,
       count(*) AS return_count, count(DISTINCT customer_sk) AS customers, sum(net_loss) AS net_loss
FROM channel_returns JOIN shoppers USING (customer_sk)
WHERE channel = 'catalog'
GROUP BY ALL
