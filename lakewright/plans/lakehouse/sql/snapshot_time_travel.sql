WITH loads AS (
    SELECT CASE WHEN year(o_orderdate) < 1998 THEN 1 WHEN year(o_orderdate) < 2000 THEN 2 ELSE 3 END AS loaded_by,
           TRY_CAST(o_totalprice AS DECIMAL(15, 2)) AS amount
    FROM orders
)
SELECT commit_no, 'append' AS operation, count(*) FILTER (loaded_by = commit_no) AS added_rows,
       count(loaded_by) AS total_rows, count(loaded_by) AS rows_as_of, sum(amount) AS revenue_as_of
FROM (VALUES (1), (2), (3)) AS commits(commit_no) LEFT JOIN loads ON loaded_by <= commit_no
GROUP BY commit_no
