WITH -- @entries
-- @features
-- @split
-- @vocab
-- @upcoming
SELECT event_id, driver_id, avg_racecraft_l22, track_specialization_l22, team_avg_pace_delta_l22, overall_reliability_rate_l22, recent_car_pace_delta_l5 FROM asof_hist
