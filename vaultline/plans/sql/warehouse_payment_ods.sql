-- The payment feed typed by the warehouse rules; rejected rows left out.
WITH ods_payment AS (
    SELECT user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date,
           CAST(trim(sum) AS DECIMAL(18,2)) AS sum, CAST(year(pay_date) AS INTEGER) AS year
    FROM stg_payment
    WHERE pay_date IS NOT NULL AND (sum IS NULL OR regexp_full_match(trim(sum), '-?[0-9]+(\.[0-9]{1,2})?'))
)
SELECT user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date, sum, year FROM ods_payment
