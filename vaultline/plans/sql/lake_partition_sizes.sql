-- Rows per lake table and non-empty year after loading every year.
WITH mart AS (
    SELECT CAST(year(make_timestamp(timestamp * 1000)) AS INTEGER) AS year, user_id
    FROM stg_traffic WHERE timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT 'ods_payment' AS table_name, CAST(year(pay_date) AS INTEGER) AS year, count(*) AS rows FROM stg_payment WHERE pay_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ods_billing', CAST(year(created_at) AS INTEGER), count(*) FROM stg_billing WHERE created_at IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ods_issue', CAST(year(start_time) AS INTEGER), count(*) FROM stg_issue WHERE start_time IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ods_traffic', CAST(year(make_timestamp(timestamp * 1000)) AS INTEGER), count(*) FROM stg_traffic WHERE timestamp IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'dm_user_traffic', year, count(*) FROM mart GROUP BY 2
