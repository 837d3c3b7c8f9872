-- The change of each ticket that landed last.
SELECT ticket_id, delivery_id, landed_at, updated_at, subdomain, organization_id, assignee_id, status, priority, subject, tags, via
FROM ticket_changes
WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY landed_at DESC, delivery_id DESC) = 1
