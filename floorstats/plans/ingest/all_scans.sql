-- The rows of both scan tables with their kind.
SELECT 'box' AS kind, * FROM box_moves
UNION ALL BY NAME
SELECT 'dest' AS kind, * FROM dest_moves
