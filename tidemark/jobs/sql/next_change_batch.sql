-- The 5,000 oldest changes from 11 March 2025 on.
SELECT row_number() OVER (ORDER BY updated_at, ticket_id, delivery_id)::INTEGER AS batch_position, *
FROM (
    SELECT DISTINCT delivery_id, ticket_id, updated_at, subdomain, status
    FROM ticket_changes
    WHERE ticket_id IS NOT NULL AND updated_at >= TIMESTAMPTZ '2025-03-11 00:00:00+00'
)
QUALIFY batch_position <= 5000
