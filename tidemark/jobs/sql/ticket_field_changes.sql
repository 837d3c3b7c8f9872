-- The fields that differ between consecutive upserts of a ticket.
WITH changes AS (
    SELECT *, false AS is_delete FROM ticket_changes WHERE ticket_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_delete FROM ticket_deletes WHERE ticket_id IS NOT NULL
), counted AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY ticket_id, updated_at ORDER BY is_delete DESC, delivery_id DESC) = 1
), by_field AS (
    SELECT ticket_id, updated_at, is_delete,
        unnest(['status', 'priority', 'subject', 'assignee_id', 'organization_id']) AS field,
        unnest([status, priority, subject, assignee_id::VARCHAR, organization_id::VARCHAR]) AS new_value
    FROM counted
)
SELECT ticket_id, updated_at, field, lag(new_value) OVER in_order AS old_value, new_value
FROM by_field
WINDOW in_order AS (PARTITION BY ticket_id, field ORDER BY updated_at NULLS FIRST)
QUALIFY NOT is_delete AND NOT lag(is_delete) OVER in_order AND old_value IS DISTINCT FROM new_value
