WITH -- @entries
-- @split
SELECT event_id, driver_number,
       CASE WHEN min(row_idx) OVER (PARTITION BY event_id) < 1200 THEN 'train'
            WHEN min(row_idx) OVER (PARTITION BY event_id) < 1550 THEN 'val' ELSE 'test' END AS split
FROM split
