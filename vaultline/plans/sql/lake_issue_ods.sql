-- Support tickets typed by the lake rules: integer customer ids, bad ids NULL.
SELECT CASE WHEN regexp_full_match(trim(user_id), '-?[0-9]+') THEN TRY_CAST(trim(user_id) AS INTEGER) END AS user_id,
       start_time, end_time, title, description, service, CAST(year(start_time) AS INTEGER) AS year
FROM stg_issue
WHERE start_time IS NOT NULL
