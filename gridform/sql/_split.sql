, indexed AS (
  SELECT *, row_number() OVER (ORDER BY season, round_no, event_id, driver_number) - 1 AS row_idx FROM entries
), split AS (
  SELECT *, CASE WHEN row_idx < 1200 THEN 'train' WHEN row_idx < 1550 THEN 'val' ELSE 'test' END AS split,
         CASE WHEN finish_position BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS is_podium
  FROM indexed
)
