WITH -- @entries
-- @features
-- @split
-- @vocab
-- @upcoming
SELECT event_id, driver_id, recent_dnf_count_l5 FROM asof_hist
