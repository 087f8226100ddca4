WITH -- @entries
-- @features
-- @split
-- @vocab
-- @upcoming
SELECT event_id, driver_id, CAST(rn AS INTEGER) AS rn, history_event_id FROM hist WHERE rn <= 5
