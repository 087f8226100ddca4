WITH -- @entries
-- @split
SELECT neg, pos, CASE WHEN pos > 0 THEN CAST(neg AS DOUBLE) / pos END AS ratio
FROM (SELECT count(*) FILTER (WHERE is_podium = 0) AS neg, count(*) FILTER (WHERE is_podium = 1) AS pos
      FROM split WHERE split IN ('train', 'val'))
