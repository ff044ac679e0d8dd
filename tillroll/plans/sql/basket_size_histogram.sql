SELECT CAST(units AS BIGINT) AS units, count(*) AS orders, avg(CAST(value AS DOUBLE)) AS avg_value
FROM (SELECT order_id, sum(item_quantity) AS units,
             sum(CAST(total_sale_price AS DECIMAL(18,2))) AS value
      FROM fact_order_items GROUP BY order_id)
GROUP BY units
