SELECT strftime(o_orderdate, '%Y-%m') AS order_month, count(*) AS order_count,
       sum(TRY_CAST(o_totalprice AS DECIMAL(15, 2))) AS revenue
FROM orders
GROUP BY ALL
