-- The versions that arrive further behind their connection's mark than each lookback allows.
WITH versions AS (
    SELECT subdomain, ticket_id, updated_at, min(landed_at) AS arrived_at
    FROM ticket_changes
    WHERE ticket_id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, max(updated_at) OVER (
        PARTITION BY subdomain ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM versions
)
SELECT subdomain, lookback_seconds, count(*) AS versions,
    count(*) FILTER (updated_at < mark - to_seconds(lookback_seconds)) AS missed
FROM marked, (VALUES (0), (300), (3600), (86400)) AS lookbacks (lookback_seconds)
GROUP BY ALL
