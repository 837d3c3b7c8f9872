-- Ticket versions from the upsert feed alone.
WITH counted AS (
    SELECT *, (subdomain, organization_id, assignee_id, status, priority, subject, tags, via) AS payload
    FROM ticket_changes
    WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id, updated_at ORDER BY delivery_id DESC) = 1
), opening AS (
    SELECT * FROM counted
    QUALIFY lag(payload) OVER (PARTITION BY ticket_id ORDER BY updated_at NULLS FIRST) IS DISTINCT FROM payload
)
SELECT ticket_id, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY ticket_id ORDER BY updated_at NULLS FIRST) AS valid_to,
    valid_to IS NULL AS is_current, subdomain, organization_id, assignee_id, status, priority, subject, tags, via
FROM opening
