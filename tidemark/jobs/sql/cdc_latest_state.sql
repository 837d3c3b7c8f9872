-- The latest change of each ticket.
SELECT ticket_id, updated_at, delivery_id, subdomain, organization_id, assignee_id, status, priority, subject, tags, via
FROM ticket_changes
WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, delivery_id DESC) = 1
