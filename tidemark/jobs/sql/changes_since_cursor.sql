-- Each connection's changes from its bound on.
WITH bounded AS (
    SELECT t.*, coalesce(c.cursor_at, c.start_at) AS read_from
    FROM ticket_changes t LEFT JOIN sync_cursors c USING (subdomain)
)
SELECT delivery_id, subdomain, ticket_id, updated_at, status, read_from
FROM bounded
WHERE read_from IS NULL OR updated_at >= read_from
