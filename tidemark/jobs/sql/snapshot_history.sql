-- Collaborator versions, from a grid of every key in every snapshot.
WITH listed AS (
    SELECT * FROM collaborator_snapshots
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sync_no, repository_owner, repository_name, user_id ORDER BY row_id DESC) = 1
), grid AS (
    SELECT *, (row_id IS NULL, login, user_type, site_admin, permissions) AS payload
    FROM (
        SELECT *
        FROM (SELECT DISTINCT repository_owner, repository_name, user_id FROM listed),
            (SELECT DISTINCT sync_no FROM collaborator_snapshots)
    ) LEFT JOIN listed USING (repository_owner, repository_name, user_id, sync_no)
), turning AS (
    SELECT * FROM grid
    QUALIFY lag(payload) OVER (PARTITION BY repository_owner, repository_name, user_id ORDER BY sync_no)
        IS DISTINCT FROM payload
)
SELECT repository_owner, repository_name, user_id, sync_no AS valid_from,
    lead(sync_no) OVER (PARTITION BY repository_owner, repository_name, user_id ORDER BY sync_no) AS valid_to,
    valid_to IS NULL AS is_current, login, user_type, site_admin, permissions
FROM turning
QUALIFY row_id IS NOT NULL
