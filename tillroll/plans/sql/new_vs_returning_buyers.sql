SELECT month,
    count(*) FILTER (WHERE month = first_month) AS new_buyers,
    count(*) FILTER (WHERE month > first_month) AS returning_buyers,
    CAST(coalesce(sum(revenue) FILTER (WHERE month = first_month), 0) AS DECIMAL(18,2)) AS new_revenue,
    CAST(coalesce(sum(revenue) FILTER (WHERE month > first_month), 0) AS DECIMAL(18,2)) AS returning_revenue
FROM (
    SELECT user_id, month, revenue, min(month) OVER (PARTITION BY user_id) AS first_month
    FROM (SELECT u.user_id, strftime(f.created_at_partition, '%Y-%m') AS month,
                 sum(CAST(f.total_sale_price AS DECIMAL(18,2))) AS revenue
          FROM fact_order_items f JOIN dim_users u ON u.user_key = f.user_key
          WHERE f.created_at_partition IS NOT NULL GROUP BY 1, 2))
GROUP BY month
