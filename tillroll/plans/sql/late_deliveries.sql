SELECT strftime(strptime(CAST(f.shipped_at AS VARCHAR), '%Y%m%d'), '%Y-%m') AS month,
    d.distribution_center_id, count(*) AS delivered_lines,
    count(*) FILTER (WHERE date_diff('day', strptime(CAST(f.shipped_at AS VARCHAR), '%Y%m%d'),
                                     strptime(CAST(f.delivered_at AS VARCHAR), '%Y%m%d')) > 5) AS late_lines,
    CAST(count(*) FILTER (WHERE date_diff('day', strptime(CAST(f.shipped_at AS VARCHAR), '%Y%m%d'),
                                     strptime(CAST(f.delivered_at AS VARCHAR), '%Y%m%d')) > 5) AS DOUBLE) / count(*) AS late_share
FROM fact_order_items f
LEFT JOIN dim_distributions d ON d.distribution_center_key = f.distribution_center_key
WHERE f.shipped_at IS NOT NULL AND f.delivered_at IS NOT NULL
GROUP BY 1, 2
