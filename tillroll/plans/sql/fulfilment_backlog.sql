, open_lines AS (
    SELECT d.distribution_center_id AS center, f.item_quantity AS units,
        f.created_at_partition AS ordered,
        CAST(strptime(CAST(f.shipped_at AS VARCHAR), '%Y%m%d') AS DATE) AS shipped,
        CAST(strptime(CAST(f.delivered_at AS VARCHAR), '%Y%m%d') AS DATE) AS delivered
    FROM fact_order_items f LEFT JOIN dim_distributions d USING (distribution_center_key)
    WHERE coalesce(lower(trim(f.status)), '') <> 'cancelled'
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
centers AS (SELECT distribution_center_id AS center FROM dim_distributions UNION ALL SELECT NULL),
waiting AS (
    SELECT day, center, sum(units) AS units FROM days
    JOIN open_lines ON ordered <= day AND coalesce(shipped, DATE '9999-01-01') > day GROUP BY day, center
),
in_transit AS (
    SELECT day, center, sum(units) AS units FROM days
    JOIN open_lines ON shipped <= day AND coalesce(delivered, DATE '9999-01-01') > day GROUP BY day, center
)
SELECT days.day, c.center AS distribution_center_id,
    CAST(coalesce(w.units, 0) AS BIGINT) AS waiting_units,
    CAST(coalesce(t.units, 0) AS BIGINT) AS in_transit_units
FROM days CROSS JOIN centers c
LEFT JOIN waiting w ON w.day = days.day AND w.center IS NOT DISTINCT FROM c.center
LEFT JOIN in_transit t ON t.day = days.day AND t.center IS NOT DISTINCT FROM c.center
