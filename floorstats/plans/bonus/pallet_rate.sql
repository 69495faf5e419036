-- Money per pallet for the count in the column named pallets.
CASE WHEN pallets > 30000 THEN 125 WHEN pallets > 25000 THEN 115 WHEN pallets > 15000 THEN 85
     WHEN pallets IS NOT NULL THEN 75 END::DECIMAL(6, 0)
