SELECT c.customer_sk, c.full_name, c.home_city, count(*) AS demographic_returns
FROM shoppers c
JOIN shoppers peer
  ON (c.gender, c.marital_status, c.education) IS NOT DISTINCT FROM (peer.gender, peer.marital_status, peer.education)
JOIN channel_returns r ON r.customer_sk = peer.customer_sk AND r.channel = 'store'
WHERE c.household.income_lower >= 30000 AND c.household.income_upper <= 80000
GROUP BY ALL
