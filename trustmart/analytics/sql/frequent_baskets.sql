WITH RECURSIVE total AS (
    SELECT count(DISTINCT order_id) AS all_baskets FROM basket_members
), holders(order_id, products, baskets) AS (
    SELECT order_id, [product_id], count(*) OVER (PARTITION BY product_id) FROM basket_members
    UNION ALL
    SELECT order_id, list_append(products, product_id), count(*) OVER (PARTITION BY products, product_id)
    FROM holders JOIN basket_members USING (order_id)
    WHERE product_id > products[-1] AND baskets >= 5 AND baskets * 10000 >= (SELECT all_baskets FROM total)
)
SELECT DISTINCT products, len(products)::INTEGER AS set_size, baskets,
    baskets / (SELECT all_baskets FROM total) AS support
FROM holders
WHERE len(products) > 1 AND baskets >= 5 AND baskets * 10000 >= (SELECT all_baskets FROM total)
