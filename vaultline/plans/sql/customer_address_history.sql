-- Periods in which a customer used a network address, ended by a record with another address.
WITH seen AS (
    SELECT user_id, upper(trim(device_ip_addr)) AS address, make_timestamp(((timestamp - timestamp % 1000) // 1000) * 1000000) AS event,
           count(*) AS n
    FROM stg_traffic
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND trim(device_ip_addr) <> ''
    GROUP BY ALL
), steps AS (
    SELECT *, lag(event) OVER (PARTITION BY user_id, address ORDER BY event) AS before FROM seen
), interrupted AS (
    SELECT DISTINCT s.user_id, s.address, s.event
    FROM steps s JOIN seen o ON o.user_id = s.user_id AND o.address <> s.address AND o.event > s.before AND o.event < s.event
), periods AS (
    SELECT s.*, count(i.event) OVER (PARTITION BY s.user_id, s.address ORDER BY s.event) AS period
    FROM steps s LEFT JOIN interrupted i ON i.user_id = s.user_id AND i.address = s.address AND i.event = s.event
)
SELECT user_id, address, min(event) AS first_seen, max(event) AS last_seen, CAST(sum(n) AS BIGINT) AS records
FROM periods GROUP BY user_id, address, period
