-- The newest collaborator snapshot against the one before.
WITH listed AS (
    SELECT * FROM collaborator_snapshots
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sync_no, repository_owner, repository_name, user_id ORDER BY row_id DESC) = 1
), ages AS (
    SELECT DISTINCT sync_no, dense_rank() OVER (ORDER BY sync_no DESC) AS age FROM collaborator_snapshots
), last_two AS (
    SELECT *, (login, user_type, site_admin, permissions) AS payload FROM listed JOIN ages USING (sync_no) WHERE age <= 2
)
SELECT repository_owner, repository_name, user_id,
    CASE
        WHEN age = 2 THEN 'deleted'
        WHEN lead(age) OVER newest_first IS NULL THEN 'inserted'
        WHEN lead(payload) OVER newest_first IS DISTINCT FROM payload THEN 'updated'
        ELSE 'unchanged'
    END AS change,
    login, user_type, site_admin, permissions
FROM last_two
WINDOW newest_first AS (PARTITION BY repository_owner, repository_name, user_id ORDER BY age)
QUALIFY row_number() OVER newest_first = 1
