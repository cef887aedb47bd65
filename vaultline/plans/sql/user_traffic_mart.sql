-- Per year and user: largest, smallest and mean bytes received; event from epoch milliseconds.
WITH t AS (
    SELECT user_id, bytes_received, CAST(year(make_timestamp(timestamp * 1000)) AS INTEGER) AS year
    FROM stg_traffic
    WHERE timestamp IS NOT NULL
)
SELECT year, user_id, max(bytes_received) AS max_bytes_received, min(bytes_received) AS min_bytes_received,
       avg(bytes_received) AS avg_bytes_received
FROM t
GROUP BY year, user_id
