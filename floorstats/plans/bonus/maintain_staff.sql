-- The people whose last sound edit is a save.
SELECT id AS staff_id, national_id, full_name, business_unit, cost_center, job_role, pool_share,
       active_flag, is_new
FROM ${numbered_staff_edits}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, edit_id DESC) = 1
    AND edit_kind = 'save'
