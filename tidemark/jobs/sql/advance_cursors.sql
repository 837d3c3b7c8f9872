-- Each connection's read and the cursor that follows from it.
WITH connections AS (
    SELECT subdomain, coalesce(cursor_at, start_at) AS read_from, coalesce(lookback_seconds, 300) AS lookback
    FROM (SELECT DISTINCT subdomain FROM ticket_changes) FULL JOIN sync_cursors USING (subdomain)
)
SELECT c.subdomain, count(t.delivery_id) AS rows_read, max(t.updated_at) AS max_updated_at,
    greatest(read_from, max(t.updated_at) - to_seconds(lookback)) AS next_cursor
FROM connections c
LEFT JOIN ticket_changes t ON t.subdomain = c.subdomain AND (read_from IS NULL OR t.updated_at >= read_from)
GROUP BY c.subdomain, read_from, lookback
