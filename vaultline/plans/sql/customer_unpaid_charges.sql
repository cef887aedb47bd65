-- Debts that payments leave open when they settle the oldest day first.
WITH billing AS (
    SELECT DISTINCT user_id, billing_period, service, tariff, CAST(trim(sum) AS DECIMAL(18,2)) AS amount, created_at
    FROM stg_billing
    WHERE created_at IS NOT NULL AND regexp_full_match(trim(sum), '-?[0-9]+(\.[0-9]{1,2})?')
), payment AS (
    SELECT DISTINCT user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date, CAST(trim(sum) AS DECIMAL(18,2)) AS amount
    FROM stg_payment
    WHERE pay_date IS NOT NULL AND regexp_full_match(trim(sum), '-?[0-9]+(\.[0-9]{1,2})?')
), owed AS (
    SELECT user_id, CAST(created_at AS DATE) AS debt_date, amount FROM billing
    UNION ALL SELECT user_id, pay_date, -amount FROM payment
), credit AS (
    SELECT user_id, -sum(amount) AS credit FROM owed WHERE amount < 0 GROUP BY user_id
), debts AS (
    SELECT user_id, debt_date, sum(amount) AS debt FROM owed WHERE amount > 0 AND user_id IS NOT NULL GROUP BY user_id, debt_date
), so_far AS (
    SELECT *, sum(debt) OVER (PARTITION BY user_id ORDER BY debt_date) - coalesce(credit, 0) AS open_so_far
    FROM debts LEFT JOIN credit USING (user_id)
)
SELECT user_id, debt_date, CAST(debt AS DECIMAL(28,2)) AS debt, CAST(least(debt, open_so_far) AS DECIMAL(28,2)) AS unpaid
FROM so_far WHERE open_so_far > 0
