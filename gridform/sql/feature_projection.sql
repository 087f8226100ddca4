WITH -- @entries
-- @features
SELECT event_id, driver_number,
       CAST(avg_finish_l5 AS DOUBLE) AS avg_finish_l5, CAST(recent_dnf_count_l5 AS DOUBLE) AS recent_dnf_count_l5,
       avg_racecraft_l22, track_specialization_l22, recent_car_pace_delta_l5, team_avg_pace_delta_l22,
       overall_reliability_rate_l22, qualifying_gap_to_pole, CAST(grid_position AS DOUBLE) AS grid_position,
       circuit_name, CASE WHEN finish_position BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS is_podium
FROM features
