SELECT
    order_number, item_sk, channel,
    CASE
        WHEN returns.channel IS NULL THEN 'not returned'
        WHEN sales.channel IS NULL THEN 'no sale'
        WHEN return_quantity > quantity THEN 'more than sold'
        WHEN sales.customer_sk <> returns.customer_sk THEN 'other customer'
        ELSE 'returned'
    END AS status,
    sales.customer_sk AS buying_customer_sk, quantity, net_paid,
    returns.customer_sk AS returning_customer_sk, return_quantity, return_amt
FROM channel_sales AS sales
FULL JOIN channel_returns AS returns USING (order_number, item_sk, channel)
