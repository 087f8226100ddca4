, flagged AS (
  SELECT *, grid_position - finish_position AS racecraft_score,
         CASE WHEN status IS NOT DISTINCT FROM 'Finished' THEN 0 ELSE 1 END AS is_dnf,
         CASE WHEN status IS NOT DISTINCT FROM 'Finished' THEN 1 ELSE 0 END AS is_finished
  FROM entries
), driver_w AS (
  SELECT event_id, driver_number, racecraft_score, is_dnf,
    CAST(sum(finish_position) OVER w5 AS DOUBLE) / nullif(count(finish_position) OVER w5, 0) AS avg_finish_l5,
    CAST(sum(is_dnf) OVER w5 AS INTEGER) AS recent_dnf_count_l5,
    CAST(sum(racecraft_score) OVER w22 AS DOUBLE) / nullif(count(racecraft_score) OVER w22, 0) AS avg_racecraft_l22
  FROM flagged
  WINDOW w5 AS (PARTITION BY series_id, driver_number ORDER BY season, round_no, event_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w22 AS (PARTITION BY series_id, driver_number ORDER BY season, round_no, event_id ROWS BETWEEN 21 PRECEDING AND CURRENT ROW)
), circuit_t AS (
  SELECT *, sum(finish_position) OVER (PARTITION BY series_id, driver_number, circuit_name) AS S,
         count(finish_position) OVER (PARTITION BY series_id, driver_number, circuit_name) AS n
  FROM entries
), track_w AS (
  SELECT event_id, driver_number,
    CASE WHEN n * count(finish_position) OVER w <> 0 THEN
      CAST(n * sum(finish_position) OVER w - count(finish_position) OVER w * S AS DOUBLE)
      / CAST(n * count(finish_position) OVER w AS DOUBLE) + 0.0 END AS track_specialization_l22
  FROM circuit_t
  WINDOW w AS (PARTITION BY series_id, driver_number, circuit_name ORDER BY season, round_no, event_id
               ROWS BETWEEN 21 PRECEDING AND CURRENT ROW)
), team_race AS (
  SELECT event_id, team_key, sum(fastest_lap_ms) AS lap_sum, count(fastest_lap_ms) AS lap_n
  FROM entries GROUP BY 1, 2
), paced AS (
  SELECT f.*,
    CASE WHEN t.lap_n <> 0 THEN CAST(t.lap_sum AS DOUBLE) / CAST(t.lap_n * 1000 AS DOUBLE) END AS team_avg_lap,
    CASE WHEN f.fastest_lap_ms IS NOT NULL AND t.lap_n <> 0
         THEN CAST(f.fastest_lap_ms * t.lap_n - t.lap_sum AS DOUBLE) / CAST(t.lap_n * 1000 AS DOUBLE) + 0.0 END AS car_pace_delta
  FROM flagged f JOIN team_race t ON t.event_id = f.event_id AND t.team_key = f.team_key
), team_w AS (
  SELECT event_id, driver_number, team_avg_lap, car_pace_delta,
    avg(car_pace_delta) OVER t5 + 0.0 AS recent_car_pace_delta_l5,
    avg(car_pace_delta) OVER t22 + 0.0 AS team_avg_pace_delta_l22,
    CAST(sum(is_finished) OVER t22 AS DOUBLE) / CAST(count(*) OVER t22 AS DOUBLE) AS overall_reliability_rate_l22
  FROM paced
  WINDOW t5 AS (PARTITION BY series_id, team_key ORDER BY season, round_no, event_id, driver_number ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         t22 AS (PARTITION BY series_id, team_key ORDER BY season, round_no, event_id, driver_number ROWS BETWEEN 21 PRECEDING AND CURRENT ROW)
), pole AS (
  SELECT event_id, min(qualifying_ms) AS pole_ms FROM entries GROUP BY 1
), features AS (
  SELECT e.*, d.racecraft_score, d.is_dnf, d.avg_finish_l5, d.recent_dnf_count_l5, d.avg_racecraft_l22,
         tr.track_specialization_l22, tw.team_avg_lap, tw.car_pace_delta,
         tw.recent_car_pace_delta_l5, tw.team_avg_pace_delta_l22, tw.overall_reliability_rate_l22,
         (e.qualifying_ms - p.pole_ms) / 1000.0 + 0.0 AS qualifying_gap_to_pole
  FROM entries e
  JOIN driver_w d USING (event_id, driver_number)
  JOIN track_w tr USING (event_id, driver_number)
  JOIN team_w tw USING (event_id, driver_number)
  JOIN pole p USING (event_id)
)
