-- The whole state after every sync, compared with the state after the sync before.
WITH changes AS (
    SELECT *, false AS is_delete FROM ticket_changes WHERE ticket_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_delete FROM ticket_deletes WHERE ticket_id IS NOT NULL
), syncs AS (
    SELECT sync_no, lead(sync_no) OVER (ORDER BY sync_no) AS next_sync_no
    FROM (SELECT sync_no FROM ticket_changes UNION SELECT sync_no FROM ticket_deletes)
), states AS (
    SELECT s.sync_no, next_sync_no, ticket_id, (subdomain, organization_id, assignee_id, status, priority, subject, tags, via) AS payload
    FROM syncs s JOIN changes c ON c.sync_no <= s.sync_no
    QUALIFY NOT is_delete AND row_number() OVER (
        PARTITION BY s.sync_no, ticket_id ORDER BY updated_at DESC NULLS LAST, is_delete DESC, delivery_id DESC) = 1
), compared AS (
    SELECT coalesce(a.sync_no, b.next_sync_no) AS sync_no, a.ticket_id IS NOT NULL AS is_live,
        b.ticket_id IS NOT NULL AS was_live, a.payload IS DISTINCT FROM b.payload AS differs
    FROM states a FULL JOIN states b ON a.sync_no = b.next_sync_no AND a.ticket_id = b.ticket_id
)
SELECT sync_no,
    count(*) FILTER (is_live AND NOT was_live) AS inserted,
    count(*) FILTER (is_live AND was_live AND differs) AS updated,
    count(*) FILTER (was_live AND NOT is_live) AS deleted,
    count(*) FILTER (is_live) AS live_rows
FROM syncs LEFT JOIN compared USING (sync_no)
GROUP BY sync_no
