-- Each distinct change once.
SELECT DISTINCT ticket_id, updated_at, subdomain, organization_id, assignee_id, status, priority, subject, tags, via
FROM ticket_changes
WHERE ticket_id IS NOT NULL AND updated_at IS NOT NULL
