WITH -- @entries
-- @features
SELECT event_id, driver_number, avg_finish_l5, recent_dnf_count_l5, avg_racecraft_l22, track_specialization_l22, recent_car_pace_delta_l5, team_avg_pace_delta_l22, overall_reliability_rate_l22, qualifying_gap_to_pole FROM features
