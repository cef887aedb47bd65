-- The traffic feed typed by the warehouse rules; rejected rows left out.
WITH ods_traffic AS (
    SELECT user_id, make_timestamp(((timestamp - timestamp % 1000) // 1000) * 1000000) AS event,
           device_id, device_ip_addr, bytes_sent, bytes_received,
           CAST(year(make_timestamp(((timestamp - timestamp % 1000) // 1000) * 1000000)) AS INTEGER) AS year
    FROM stg_traffic
    WHERE timestamp IS NOT NULL
)
SELECT user_id, event, device_id, device_ip_addr, bytes_sent, bytes_received, year FROM ods_traffic
