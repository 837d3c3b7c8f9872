-- Null keys, null cursors and repeats in every load of the typed feeds.
WITH loaded (table_name, sync_no, scope, id, cursor_at, has_cursor) AS (
    SELECT 'ticket_changes', sync_no, NULL, ticket_id, updated_at, true FROM ticket_changes
    UNION ALL
    SELECT 'ticket_deletes', sync_no, NULL, ticket_id, updated_at, true FROM ticket_deletes
    UNION ALL
    SELECT 'collaborator_snapshots', sync_no, [repository_owner, repository_name], user_id, NULL, false
    FROM collaborator_snapshots
)
SELECT table_name, sync_no, count(*) AS row_count,
    count(*) FILTER (id IS NULL) AS null_keys,
    count(*) FILTER (has_cursor AND cursor_at IS NULL) AS null_cursors,
    count(DISTINCT (scope, id)) FILTER (id IS NOT NULL) AS distinct_keys,
    count(id) - count(DISTINCT (scope, id, cursor_at)) FILTER (id IS NOT NULL) AS repeated_rows,
    null_keys = 0 AND null_cursors = 0 AND (has_cursor OR repeated_rows = 0) AS passed
FROM loaded
GROUP BY table_name, sync_no, has_cursor
