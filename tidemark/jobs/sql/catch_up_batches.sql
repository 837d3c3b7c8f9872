-- Each connection's backlog in pages of 100 and batches of 50 pages.
WITH bounded AS (
    SELECT t.*, coalesce(c.cursor_at, c.start_at) AS read_from
    FROM ticket_changes t LEFT JOIN sync_cursors c USING (subdomain)
), backlog AS (
    SELECT DISTINCT subdomain, updated_at, ticket_id, delivery_id
    FROM bounded
    WHERE ticket_id IS NOT NULL AND updated_at >= coalesce(read_from, updated_at)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY subdomain ORDER BY updated_at, ticket_id, delivery_id) - 1 AS n FROM backlog
)
SELECT subdomain, n // 100 + 1 AS page_no, n // 5000 + 1 AS batch_no, count(*)::INTEGER AS changes,
    arg_max(updated_at, n) AS last_updated_at, arg_max(ticket_id, n) AS last_ticket_id,
    arg_max(delivery_id, n) AS last_delivery_id
FROM numbered
GROUP BY ALL
