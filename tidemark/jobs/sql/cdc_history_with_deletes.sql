-- Ticket versions, each closed by the next version or delete.
WITH changes AS (
    SELECT *, false AS is_delete FROM ticket_changes WHERE ticket_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_delete FROM ticket_deletes WHERE ticket_id IS NOT NULL
), counted AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY ticket_id, updated_at ORDER BY is_delete DESC, delivery_id DESC) = 1
), turning AS (
    SELECT *, (is_delete, subdomain, organization_id, assignee_id, status, priority, subject, tags, via) AS payload
    FROM counted
    QUALIFY lag(payload) OVER (PARTITION BY ticket_id ORDER BY updated_at NULLS FIRST) IS DISTINCT FROM payload
), closed AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY ticket_id ORDER BY updated_at NULLS FIRST) AS valid_to FROM turning
)
SELECT ticket_id, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
    subdomain, organization_id, assignee_id, status, priority, subject, tags, via
FROM closed
WHERE NOT is_delete
