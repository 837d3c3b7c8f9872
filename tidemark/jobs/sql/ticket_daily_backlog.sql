-- The live tickets at the end of each day from 1 to 30 March 2025.
WITH changes AS (
    SELECT *, false AS is_delete FROM ticket_changes WHERE ticket_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_delete FROM ticket_deletes WHERE ticket_id IS NOT NULL
), days AS (
    SELECT DATE '2025-03-01' + n::INTEGER AS "day" FROM range(30) AS numbers (n)
), latest AS (
    SELECT * FROM days, changes
    WHERE updated_at IS NULL OR epoch_us(updated_at) < epoch_us(("day" + 1)::TIMESTAMP)
    QUALIFY row_number() OVER (
        PARTITION BY "day", ticket_id ORDER BY updated_at DESC NULLS LAST, is_delete DESC, delivery_id DESC) = 1
)
SELECT "day", subdomain, status, count(*) AS tickets
FROM latest
WHERE NOT is_delete
GROUP BY ALL
