-- Traffic typed by the lake rules: event from epoch milliseconds, milliseconds kept.
SELECT user_id, make_timestamp(timestamp * 1000) AS event, device_id, device_ip_addr, bytes_sent, bytes_received,
       CAST(year(make_timestamp(timestamp * 1000)) AS INTEGER) AS year
FROM stg_traffic
WHERE timestamp IS NOT NULL
