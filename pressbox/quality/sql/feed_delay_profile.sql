WITH delays AS (
    SELECT 'pbp' AS dataset, season, date_sub('second', play_time, received_at) AS delay FROM pbp
    UNION ALL
    SELECT 'betting_lines', season, date_sub('second', quoted_at, received_at) FROM betting_lines
)
SELECT dataset, season::INT AS season, count(*) AS row_count,
    count(*) FILTER (delay > 60) AS over_one_minute,
    count(*) FILTER (delay > 3600) AS over_one_hour,
    count(*) FILTER (delay > 86400) AS over_one_day,
    count(*) FILTER (delay > 7 * 86400) AS over_one_week,
    max(delay) AS longest_delay_seconds
FROM delays
WHERE delay IS NOT NULL
GROUP BY ALL
