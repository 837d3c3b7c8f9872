-- The tickets at the start of 16 March 2025, and whether that version had landed by then.
WITH changes AS (
    SELECT *, false AS is_delete FROM ticket_changes WHERE ticket_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_delete FROM ticket_deletes WHERE ticket_id IS NOT NULL
), latest AS (
    SELECT * FROM changes
    WHERE updated_at IS NULL OR updated_at <= TIMESTAMPTZ '2025-03-16 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, is_delete DESC, delivery_id DESC) = 1
)
SELECT ticket_id, updated_at, status, priority, assignee_id,
    EXISTS (
        SELECT 1 FROM ticket_changes t
        WHERE t.ticket_id = latest.ticket_id AND t.updated_at IS NOT DISTINCT FROM latest.updated_at
            AND t.landed_at <= TIMESTAMPTZ '2025-03-16 00:00:00+00'
    ) AS known_then
FROM latest
WHERE NOT is_delete
