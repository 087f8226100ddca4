WITH -- @entries
-- @features
-- @split
-- @vocab
-- @upcoming
SELECT event_id, driver_id, avg_finish_l5 FROM asof_hist
