-- total_moves over effective_hours to two places, in integers because DuckDB divides in doubles.
CASE WHEN effective_hours > 0
     THEN 0.01 * sign(total_moves) * (
         (20000 * abs(total_moves)::HUGEINT + (100 * effective_hours)::BIGINT)
         // (200 * effective_hours)::BIGINT)::BIGINT
     ELSE 0 END::DECIMAL(18, 2)
