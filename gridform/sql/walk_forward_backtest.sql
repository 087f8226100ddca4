WITH -- @entries
-- @features
SELECT event_id, driver_number,
  CAST(sum(finish_position) OVER h5 AS DOUBLE) / nullif(count(finish_position) OVER h5, 0) AS avg_finish_l5,
  CAST(coalesce(sum(CASE WHEN status IS NOT DISTINCT FROM 'DNF' THEN 1 ELSE 0 END) OVER h5, 0) AS INTEGER) AS recent_dnf_count_l5,
  avg(avg_racecraft_l22) OVER h22 + 0.0 AS avg_racecraft_l22,
  avg(track_specialization_l22) OVER h22 + 0.0 AS track_specialization_l22,
  avg(team_avg_pace_delta_l22) OVER h22 + 0.0 AS team_avg_pace_delta_l22,
  avg(overall_reliability_rate_l22) OVER h22 + 0.0 AS overall_reliability_rate_l22,
  avg(recent_car_pace_delta_l5) OVER h5 + 0.0 AS recent_car_pace_delta_l5
FROM features
WINDOW h5 AS (PARTITION BY series_id, driver_number ORDER BY season, round_no, event_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       h22 AS (PARTITION BY series_id, driver_number ORDER BY season, round_no, event_id ROWS BETWEEN 22 PRECEDING AND 1 PRECEDING)
