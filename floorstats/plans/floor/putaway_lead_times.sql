-- Each received label's first valid destination scan and the box scan before it.
WITH scans AS ${complete_scans},
received AS (SELECT lpn, min(moved_at) AS received_at FROM scans WHERE kind = 'box' GROUP BY lpn),
putaways AS (
    SELECT lpn, moved_at AS putaway_at, login, to_loc FROM scans JOIN received USING (lpn)
    WHERE kind = 'dest' AND is_valid AND moved_at >= received_at
    QUALIFY row_number() OVER (PARTITION BY lpn ORDER BY moved_at, scan_id) = 1
), handovers AS (
    SELECT lpn, max(moved_at) AS handed_over_at FROM scans JOIN putaways USING (lpn)
    WHERE kind = 'box' AND moved_at <= putaway_at GROUP BY lpn
)
SELECT lpn, received_at, handed_over_at, putaway_at, login AS driver, to_loc,
       (epoch_us(putaway_at) - epoch_us(handed_over_at)) / 1e6 AS wait_seconds
FROM received LEFT JOIN putaways USING (lpn) LEFT JOIN handovers USING (lpn)
