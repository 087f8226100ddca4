WITH -- @entries
-- @split
SELECT event_id, driver_number, row_idx, split, is_podium FROM split WHERE split IN ('train', 'val')
