-- Dated rows refused by strict typing, per feed, column and raw value.
SELECT 'payment' AS feed, 'sum' AS column_name, sum AS raw_value, count(*) AS rows
FROM stg_payment
WHERE pay_date IS NOT NULL AND sum IS NOT NULL AND NOT regexp_full_match(trim(sum), '-?[0-9]+(\.[0-9]{1,2})?')
GROUP BY sum
UNION ALL
SELECT 'billing', 'sum', sum, count(*)
FROM stg_billing
WHERE created_at IS NOT NULL AND sum IS NOT NULL AND NOT regexp_full_match(trim(sum), '-?[0-9]+(\.[0-9]{1,2})?')
GROUP BY sum
UNION ALL
SELECT 'issue', 'user_id', user_id, count(*)
FROM stg_issue
WHERE start_time IS NOT NULL AND user_id IS NOT NULL
  AND NOT (regexp_full_match(trim(user_id), '-?[0-9]+') AND TRY_CAST(trim(user_id) AS INTEGER) IS NOT NULL)
GROUP BY user_id
