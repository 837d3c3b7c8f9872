-- Seven-day and one-hour slices up to 23:30 on 30 March 2025, worked out in UTC wall time.
WITH ranges AS (
    SELECT subdomain, TIMESTAMP '2025-03-30 23:30:00' AS as_of, coalesce(cursor_at, start_at) AT TIME ZONE 'UTC' AS bound,
        date_trunc('day', as_of)::TIMESTAMP AS last_day,
        least(date_trunc('day', coalesce(bound, as_of - INTERVAL 10 DAY))::TIMESTAMP, last_day) AS first_day
    FROM sync_cursors
), starts AS (
    SELECT *, 'days' AS kind, unnest(generate_series(first_day, last_day, INTERVAL 7 DAY)) AS begins FROM ranges
    UNION ALL
    SELECT *, 'hours', unnest(range(coalesce(bound, as_of - INTERVAL 1 HOUR), as_of, INTERVAL 1 HOUR)) FROM ranges
)
SELECT subdomain, kind, row_number() OVER (PARTITION BY subdomain, kind ORDER BY begins)::INTEGER AS slice_no,
    begins AT TIME ZONE 'UTC' AS slice_start,
    if(kind = 'days', least(begins + INTERVAL 6 DAY, last_day), least(begins + INTERVAL 1 HOUR, as_of))
        AT TIME ZONE 'UTC' AS slice_end
FROM starts
