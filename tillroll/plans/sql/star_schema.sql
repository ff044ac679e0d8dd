-- Cleaned tables and the star schema of the base extract, as DuckDB CTEs.
-- Source views: shop_orders, order_items, products, users, distribution_centers.
-- A report appends its own CTEs and final SELECT after this block.
WITH
clean_orders AS (
    SELECT order_id, CAST(timezone('UTC', min(created_at)) AS DATE) AS created_at
    FROM shop_orders
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY order_id
),
item_rows AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY order_id, product_id
            ORDER BY id ASC NULLS LAST, user_id ASC NULLS LAST, status ASC NULLS LAST,
                     created_at ASC NULLS LAST, shipped_at ASC NULLS LAST,
                     delivered_at ASC NULLS LAST, returned_at ASC NULLS LAST,
                     sale_price ASC NULLS LAST) AS rn
    FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
item_units AS (
    SELECT order_id, product_id,
        CAST(count(DISTINCT id) + count(*) FILTER (WHERE id IS NULL) AS INTEGER) AS item_quantity
    FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
),
clean_order_items AS (
    SELECT r.order_id, r.product_id, r.user_id, r.status,
        CAST(timezone('UTC', r.shipped_at) AS DATE) AS shipped_at,
        CAST(timezone('UTC', r.delivered_at) AS DATE) AS delivered_at,
        CAST(timezone('UTC', r.returned_at) AS DATE) AS returned_at,
        r.sale_price, o.created_at, u.item_quantity
    FROM item_rows r
    JOIN item_units u ON u.order_id = r.order_id AND u.product_id = r.product_id
    LEFT JOIN clean_orders o ON o.order_id = r.order_id
    WHERE r.rn = 1
),
clean_products AS (
    SELECT id AS product_id, cost, category, name, brand, department, sku, distribution_center_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY cost ASC NULLS LAST, category ASC NULLS LAST, name ASC NULLS LAST,
                     brand ASC NULLS LAST, department ASC NULLS LAST, sku ASC NULLS LAST,
                     distribution_center_id ASC NULLS LAST) AS rn
        FROM products WHERE id IS NOT NULL)
    WHERE rn = 1
),
clean_users AS (
    SELECT id AS user_id, email, age, gender, state, street_address, postal_code, city, country,
        latitude, longitude, traffic_source, created_at,
        concat_ws(' ', first_name, last_name) AS username
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, email ASC NULLS LAST,
                     age ASC NULLS LAST, gender ASC NULLS LAST, state ASC NULLS LAST,
                     street_address ASC NULLS LAST, postal_code ASC NULLS LAST,
                     city ASC NULLS LAST, country ASC NULLS LAST, latitude ASC NULLS LAST,
                     longitude ASC NULLS LAST, traffic_source ASC NULLS LAST,
                     created_at ASC NULLS LAST, user_geom ASC NULLS LAST) AS rn
        FROM users WHERE id IS NOT NULL)
    WHERE rn = 1
),
clean_distribution_centers AS (
    SELECT id AS distribution_center_id, name, latitude, longitude
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY name ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
        FROM distribution_centers WHERE id IS NOT NULL)
    WHERE rn = 1
),
keyed_products AS (
    SELECT *, md5(concat_ws(',', CAST(product_id AS VARCHAR), CAST(cost AS VARCHAR), category,
        name, brand, department, sku, CAST(distribution_center_id AS VARCHAR))) AS product_key
    FROM clean_products
),
keyed_users AS (
    SELECT *, md5(concat_ws(',', CAST(user_id AS VARCHAR), email, CAST(age AS VARCHAR), gender,
        state, street_address, postal_code, city, country, CAST(latitude AS VARCHAR),
        CAST(longitude AS VARCHAR), traffic_source,
        strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S')
            || CASE WHEN microsecond(timezone('UTC', created_at)) % 1000000 = 0 THEN ''
                    ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', created_at)) % 1000000
                                                AS VARCHAR), 6, '0'), '0') END,
        username)) AS user_key
    FROM clean_users
),
dim_products AS (
    SELECT product_key, product_id, category, name, brand, department, sku FROM keyed_products
),
dim_users AS (
    SELECT user_key, user_id, username, email, age, gender, state, street_address, postal_code,
        city, country, latitude, longitude, traffic_source
    FROM keyed_users
),
dim_distributions AS (
    SELECT md5(concat_ws(',', CAST(distribution_center_id AS VARCHAR), name,
            CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR))) AS distribution_center_key,
        distribution_center_id, name, latitude, longitude
    FROM clean_distribution_centers
),
fact_order_items AS (
    SELECT i.order_id, p.product_key, u.user_key, d.distribution_center_key, i.status,
        CAST(strftime(i.created_at, '%Y%m%d') AS INTEGER) AS created_at,
        CAST(strftime(i.shipped_at, '%Y%m%d') AS INTEGER) AS shipped_at,
        CAST(strftime(i.delivered_at, '%Y%m%d') AS INTEGER) AS delivered_at,
        CAST(strftime(i.returned_at, '%Y%m%d') AS INTEGER) AS returned_at,
        p.cost, i.item_quantity, i.sale_price,
        p.cost * i.item_quantity AS total_cost,
        i.sale_price * i.item_quantity AS total_sale_price,
        i.sale_price * i.item_quantity - p.cost * i.item_quantity AS profit,
        i.created_at AS created_at_partition
    FROM clean_order_items i
    LEFT JOIN keyed_products p ON p.product_id = i.product_id
    LEFT JOIN keyed_users u ON u.user_id = i.user_id
    LEFT JOIN dim_distributions d ON d.distribution_center_id = p.distribution_center_id
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date_actual,
        year(d) AS year, quarter(d) AS quarter,
        'Q' || CAST(quarter(d) AS VARCHAR) || '-' || CAST(year(d) AS VARCHAR) AS year_quarter,
        dayofweek(d) IN (0, 6) AS is_weekend
    FROM range(DATE '2016-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
)
