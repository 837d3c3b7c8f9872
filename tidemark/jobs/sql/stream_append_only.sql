-- Every delivered upsert.
SELECT delivery_id, ticket_id, updated_at, subdomain, organization_id, assignee_id, status, priority, subject, tags, via,
    sync_no, landed_at
FROM ticket_changes
