SELECT c.cohort, CAST(a.month_index - c.cohort_index AS INTEGER) AS months_since,
    count(DISTINCT a.user_id) AS buyers, s.cohort_size,
    CAST(count(DISTINCT a.user_id) AS DOUBLE) / s.cohort_size AS retention
FROM (SELECT DISTINCT u.user_id,
             year(f.created_at_partition) * 12 + month(f.created_at_partition) AS month_index
      FROM fact_order_items f JOIN dim_users u ON u.user_key = f.user_key
      WHERE f.created_at_partition IS NOT NULL) a
JOIN (SELECT user_id, strftime(timezone('UTC', created_at), '%Y-%m') AS cohort,
             year(timezone('UTC', created_at)) * 12 + month(timezone('UTC', created_at)) AS cohort_index
      FROM clean_users WHERE created_at IS NOT NULL) c ON c.user_id = a.user_id
JOIN (SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS cohort, count(*) AS cohort_size
      FROM clean_users WHERE created_at IS NOT NULL GROUP BY 1) s ON s.cohort = c.cohort
GROUP BY c.cohort, a.month_index - c.cohort_index, s.cohort_size
