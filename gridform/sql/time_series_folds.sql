WITH -- @entries
-- @split
, tv AS (
  SELECT event_id, driver_number, row_number() OVER (ORDER BY row_idx) - 1 AS p
  FROM split WHERE split IN ('train', 'val')
), sizes AS (SELECT count(*) AS n, count(*) // 6 AS m FROM tv),
folds AS (SELECT CAST(i AS INTEGER) AS fold, n - (5 - i) * m AS start, m FROM sizes, range(5) t(i) WHERE m > 0)
SELECT f.fold, CASE WHEN tv.p < f.start THEN 'train' ELSE 'test' END AS role, tv.event_id, tv.driver_number, tv.p
FROM tv JOIN folds f ON tv.p < f.start + f.m
