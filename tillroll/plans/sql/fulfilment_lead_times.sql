SELECT month,
    count(ship_days) AS shipped_lines, avg(ship_days) AS avg_ship_days,
    CAST(quantile_disc(ship_days, 0.5) AS INTEGER) AS median_ship_days,
    CAST(max(ship_days) AS INTEGER) AS max_ship_days,
    count(deliver_days) AS delivered_lines, avg(deliver_days) AS avg_deliver_days,
    CAST(quantile_disc(deliver_days, 0.5) AS INTEGER) AS median_deliver_days
FROM (
    SELECT strftime(created_at_partition, '%Y-%m') AS month,
        date_diff('day', strptime(CAST(created_at AS VARCHAR), '%Y%m%d'),
                         strptime(CAST(shipped_at AS VARCHAR), '%Y%m%d')) AS ship_days,
        date_diff('day', strptime(CAST(shipped_at AS VARCHAR), '%Y%m%d'),
                         strptime(CAST(delivered_at AS VARCHAR), '%Y%m%d')) AS deliver_days
    FROM fact_order_items WHERE created_at_partition IS NOT NULL)
GROUP BY month
