SELECT DISTINCT manufact_id, product_name
FROM item_dim
WHERE manufact_id IN (
    SELECT manufact_id FROM item_dim
    WHERE category = 'Women' AND color IN ('pale', 'teal') AND trim(units) IN ('Case', 'Each')
       OR category = 'Men' AND color IN ('amber', 'pale') AND trim(units) IN ('Each', 'Roll'))
