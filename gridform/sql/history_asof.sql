WITH -- @entries
-- @features
-- @split
-- @vocab
-- @upcoming
SELECT t.event_id, t.driver_id, e.event_id AS history_event_id FROM targets t LEFT JOIN entries e ON e.series_id = t.series_id AND e.driver_number = t.driver_id AND (e.season < t.t_season OR (e.season = t.t_season AND e.round_no < t.t_round))
