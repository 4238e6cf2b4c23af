coalesce(sum(($1)::DECIMAL(38, 6))::DOUBLE, 0)
