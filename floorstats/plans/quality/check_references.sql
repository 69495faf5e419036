-- Every alias and evaluation that points at something missing or unusable.
SELECT if(status IS NULL, 'alias_worker', 'alias_not_active') AS rule, alias_name AS row_key,
       username AS points_at
FROM worker_aliases LEFT JOIN workers USING (username) WHERE status IS DISTINCT FROM 'active'
UNION
SELECT 'evaluation_staff', edit_id::VARCHAR, staff_id::VARCHAR
FROM evaluation_edits ANTI JOIN ${maintain_staff} USING (staff_id) WHERE staff_id IS NOT NULL
UNION
SELECT 'evaluation_pool', edit_id::VARCHAR, bonus_year || '-' || bonus_month
FROM evaluation_edits ANTI JOIN ${upsert_bonus_pools} USING (bonus_year, bonus_month)
WHERE bonus_year IS NOT NULL AND bonus_month IS NOT NULL
