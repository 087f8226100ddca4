WITH -- @entries
-- @features
-- @split
-- @vocab
SELECT s.event_id, s.driver_number, s.row_idx, s.split, s.is_podium,
       CAST(f.avg_finish_l5 AS DOUBLE) AS avg_finish_l5, CAST(f.recent_dnf_count_l5 AS DOUBLE) AS recent_dnf_count_l5,
       f.avg_racecraft_l22, f.track_specialization_l22, f.recent_car_pace_delta_l5, f.team_avg_pace_delta_l22,
       f.overall_reliability_rate_l22, f.qualifying_gap_to_pole, CAST(f.grid_position AS DOUBLE) AS grid_position,
       v.circuit_slot
FROM split s JOIN features f USING (event_id, driver_number) LEFT JOIN vocab v ON v.circuit_name = s.circuit_name
