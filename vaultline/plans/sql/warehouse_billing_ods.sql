-- The billing feed typed by the warehouse rules; rejected rows left out.
WITH ods_billing AS (
    SELECT user_id, billing_period, service, tariff, CAST(trim(sum) AS DECIMAL(18,2)) AS sum, created_at,
           CAST(year(created_at) AS INTEGER) AS year
    FROM stg_billing
    WHERE created_at IS NOT NULL AND (sum IS NULL OR regexp_full_match(trim(sum), '-?[0-9]+(\.[0-9]{1,2})?'))
)
SELECT user_id, billing_period, service, tariff, sum, created_at, year FROM ods_billing
