SELECT race_id, CAST(split_part(race_id, '_', 1) AS INTEGER) AS season, CAST(split_part(race_id, '_', 2) AS INTEGER) AS round_no
FROM (SELECT DISTINCT race_id FROM upcoming_grid)
