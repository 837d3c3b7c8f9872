-- The collaborators of the newest listing that has any.
SELECT repository_owner, repository_name, user_id, sync_no, login, user_type, site_admin, permissions
FROM collaborator_snapshots
WHERE user_id IS NOT NULL AND sync_no = (SELECT max(sync_no) FROM collaborator_snapshots WHERE user_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY repository_owner, repository_name, user_id ORDER BY row_id DESC) = 1
