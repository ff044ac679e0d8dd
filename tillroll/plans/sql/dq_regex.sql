SELECT 'users' AS table_name, 'email' AS column_name, element_count, unexpected_count,
    unexpected_count = 0 AS success
FROM (SELECT count(*) AS element_count,
             count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(
                 email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS unexpected_count
      FROM users)
