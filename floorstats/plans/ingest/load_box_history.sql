-- The stored box scans.
SELECT scan_id, lpn, product, product_owner, to_loc, from_loc, moved_at, username, qa_mark,
       load_week, load_id, work_day, in_shift, is_valid
FROM ${stored_scans} WHERE kind = 'box'
