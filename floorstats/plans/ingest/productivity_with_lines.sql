-- The dated daily rows if the export lines in the relation named added join the scan tables.
WITH box_moves AS (FROM box_moves UNION ALL BY NAME
                   SELECT lpn, from_loc, to_loc, username, moved_at FROM added WHERE kind = 'box'),
dest_moves AS (FROM dest_moves UNION ALL BY NAME
               SELECT lpn, from_loc, to_loc, username, moved_at FROM added WHERE kind = 'dest')
FROM ${dated_productivity}
