-- The issue feed typed by the warehouse rules; rejected rows left out.
WITH ods_issue AS (
    SELECT TRY_CAST(trim(user_id) AS INTEGER) AS user_id, start_time, end_time, service, description, title,
           CAST(year(start_time) AS INTEGER) AS year
    FROM stg_issue
    WHERE start_time IS NOT NULL
      AND (user_id IS NULL OR (regexp_full_match(trim(user_id), '-?[0-9]+') AND TRY_CAST(trim(user_id) AS INTEGER) IS NOT NULL))
)
SELECT user_id, start_time, end_time, service, description, title, year FROM ods_issue
