-- The mdm feed typed by the warehouse rules; rejected rows left out.
WITH ods_mdm AS (
    SELECT id, legal_type, district, registered_at, billing_mode, is_vip, CAST(year(registered_at) AS INTEGER) AS year
    FROM mdm_user
    WHERE registered_at IS NOT NULL
)
SELECT id, legal_type, district, registered_at, billing_mode, is_vip, year FROM ods_mdm
