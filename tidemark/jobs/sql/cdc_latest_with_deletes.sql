-- The tickets whose latest change is an upsert.
WITH changes AS (
    SELECT *, false AS is_delete FROM ticket_changes WHERE ticket_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_delete FROM ticket_deletes WHERE ticket_id IS NOT NULL
)
SELECT ticket_id, updated_at, delivery_id, subdomain, organization_id, assignee_id, status, priority, subject, tags, via
FROM changes
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, is_delete DESC, delivery_id DESC) = 1
    AND NOT is_delete
