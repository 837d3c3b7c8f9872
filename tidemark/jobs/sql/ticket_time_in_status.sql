-- Time and spells per ticket and status before 31 March 2025.
WITH changes AS (
    SELECT *, false AS is_delete FROM ticket_changes WHERE ticket_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_delete FROM ticket_deletes WHERE ticket_id IS NOT NULL
), counted AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY ticket_id, updated_at ORDER BY is_delete DESC, delivery_id DESC) = 1
), held AS (
    SELECT *,
        lead(updated_at, 1, TIMESTAMPTZ '2025-03-31 00:00:00+00') OVER in_order AS held_until,
        lag((is_delete, status)) OVER in_order IS DISTINCT FROM (is_delete, status) AS begins
    FROM counted
    WHERE updated_at < TIMESTAMPTZ '2025-03-31 00:00:00+00'
    WINDOW in_order AS (PARTITION BY ticket_id ORDER BY updated_at)
)
SELECT ticket_id, status, sum(epoch_us(held_until) - epoch_us(updated_at))::BIGINT AS micros,
    count(*) FILTER (begins) AS spells
FROM held
WHERE NOT is_delete
GROUP BY ALL
