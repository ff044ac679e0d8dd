SELECT c.date_key, c.date_actual, day(c.date_actual) AS day_of_month, month(c.date_actual) AS month_number, c.year,
    dayname(c.date_actual) AS day_name, monthname(c.date_actual) AS month_name, c.quarter, c.year_quarter, c.is_weekend,
    dayofweek(c.date_actual) + 1 AS day_of_week, dayofyear(c.date_actual) AS day_of_year,
    CAST(strftime(c.date_actual, '%U') AS INTEGER) AS week_of_year,
    CAST(date_trunc('month', c.date_actual) AS DATE) AS first_day_of_month, last_day(c.date_actual) AS last_day_of_month,
    strftime(c.date_actual, '%Y-%m') AS yyyy_mm, CAST(strftime(c.date_actual, '%V') AS INTEGER) AS iso_week_of_year,
    CAST(strftime(c.date_actual, '%G') AS INTEGER) AS iso_year, strftime(c.date_actual, '%G-W%V') AS iso_year_week,
    count(f.created_at) AS lines, CAST(coalesce(sum(f.item_quantity), 0) AS BIGINT) AS units,
    coalesce(sum(CAST(f.total_sale_price AS DECIMAL(18,2))), 0) AS revenue
FROM dim_date c LEFT JOIN fact_order_items f ON f.created_at = c.date_key
GROUP BY c.date_key, c.date_actual, c.year, c.quarter, c.year_quarter, c.is_weekend
