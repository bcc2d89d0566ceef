WITH customers AS (
    SELECT customer_sk AS entity_sk, count(DISTINCT (channel, order_number)) AS order_count,
           sum(quantity)::BIGINT AS units, sum(net_paid) AS revenue
    FROM channel_sales WHERE customer_sk IS NOT NULL GROUP BY ALL
), products AS (
    SELECT item_sk AS entity_sk, count(DISTINCT (channel, order_number)) AS order_count,
           sum(quantity)::BIGINT AS units, sum(net_paid) AS revenue
    FROM channel_sales GROUP BY ALL
), lists AS (
    SELECT 'customers_by_spend' AS list_name, (row_number() OVER (ORDER BY revenue DESC, entity_sk))::INT AS position, *
    FROM customers
    UNION ALL SELECT 'products_by_units', (row_number() OVER (ORDER BY units DESC, entity_sk))::INT, * FROM products
    UNION ALL SELECT 'products_by_revenue', (row_number() OVER (ORDER BY revenue DESC, entity_sk))::INT, * FROM products
)
SELECT * FROM lists WHERE position <= 5
