-- Billing charges typed by the lake rules: whole-unit amounts, creation day only.
SELECT user_id, billing_period, service, tariff,
       CASE WHEN regexp_full_match(trim(sum), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trunc(CAST(trim(sum) AS DECIMAL(38,2))) AS INTEGER) END AS sum,
       CAST(created_at AS DATE) AS created_at, CAST(year(created_at) AS INTEGER) AS year
FROM stg_billing
WHERE created_at IS NOT NULL
