-- Payments typed by the lake rules: whole-unit amounts, bad values NULL.
SELECT user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date,
       CASE WHEN regexp_full_match(trim(sum), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trunc(CAST(trim(sum) AS DECIMAL(38,2))) AS INTEGER) END AS sum,
       CAST(year(pay_date) AS INTEGER) AS year
FROM stg_payment
WHERE pay_date IS NOT NULL
