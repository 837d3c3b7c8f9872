-- Every delivered upsert and delete, flagged.
SELECT false AS is_delete, ticket_id, updated_at, subdomain, landed_at, delivery_id, status, assignee_id, tags
FROM ticket_changes
UNION ALL BY NAME
SELECT true AS is_delete, ticket_id, updated_at, subdomain, landed_at
FROM ticket_deletes
