, places AS (
    SELECT latitude, longitude, min(distribution_center_id) AS center_id
    FROM dim_distributions
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY latitude, longitude
),
distances AS (
    SELECT p.product_id, c.center_id, c.latitude, c.longitude, sum(f.item_quantity) AS units,
        sum(f.item_quantity * 2 * 6371.0 * asin(least(1.0, sqrt(
            pow(sin(radians(u.latitude - c.latitude) / 2), 2) + cos(radians(u.latitude))
            * cos(radians(c.latitude)) * pow(sin(radians(u.longitude - c.longitude) / 2), 2)))))
            / sum(f.item_quantity) AS km
    FROM fact_order_items f
    JOIN dim_products p ON p.product_key = f.product_key
    JOIN dim_users u ON u.user_key = f.user_key
    CROSS JOIN places c
    WHERE u.latitude BETWEEN -90 AND 90 AND u.longitude BETWEEN -180 AND 180
    GROUP BY ALL
),
best AS (
    SELECT * FROM distances
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY km, center_id) = 1
)
SELECT b.product_id, CAST(b.units AS BIGINT) AS units, p.distribution_center_id AS current_center_id,
    n.km AS current_km, b.center_id AS best_center_id, b.km AS best_km, b.units * (n.km - b.km) AS saved_km
FROM best b
JOIN clean_products p ON p.product_id = b.product_id
LEFT JOIN dim_distributions d ON d.distribution_center_id = p.distribution_center_id
LEFT JOIN distances n ON n.product_id = b.product_id AND n.latitude = d.latitude AND n.longitude = d.longitude
