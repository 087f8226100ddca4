, lf_driver AS (
  SELECT event_id, driver_number,
    CAST(sum(finish_position) OVER p5 AS DOUBLE) / nullif(count(finish_position) OVER p5, 0) AS avg_finish_l5,
    CAST(coalesce(sum(is_dnf) OVER p5, 0) AS INTEGER) AS recent_dnf_count_l5,
    CAST(sum(racecraft_score) OVER p22 AS DOUBLE) / nullif(count(racecraft_score) OVER p22, 0) AS avg_racecraft_l22,
    coalesce(sum(finish_position) OVER pall, 0) AS all_sum, count(finish_position) OVER pall AS all_n
  FROM flagged
  WINDOW p5 AS (PARTITION BY series_id, driver_number ORDER BY season, round_no, event_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         p22 AS (PARTITION BY series_id, driver_number ORDER BY season, round_no, event_id ROWS BETWEEN 22 PRECEDING AND 1 PRECEDING),
         pall AS (PARTITION BY series_id, driver_number ORDER BY season, round_no, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), lf_circuit AS (
  SELECT event_id, driver_number,
    sum(finish_position) OVER c22 AS c_sum, count(finish_position) OVER c22 AS c_n
  FROM entries
  WINDOW c22 AS (PARTITION BY series_id, driver_number, circuit_name ORDER BY season, round_no, event_id
                 ROWS BETWEEN 22 PRECEDING AND 1 PRECEDING)
), team_ranked AS (
  SELECT tw.*, e.series_id, e.team_key,
    row_number() OVER (PARTITION BY e.series_id, e.team_key ORDER BY e.season, e.round_no, e.event_id, e.driver_number) - 1 AS ord
  FROM team_w tw JOIN entries e USING (event_id, driver_number)
), team_first AS (
  SELECT event_id, series_id, team_key, min(ord) AS first_ord FROM team_ranked GROUP BY ALL
), team_prev AS (
  SELECT f.event_id, f.series_id, f.team_key, p.recent_car_pace_delta_l5, p.team_avg_pace_delta_l22,
         p.overall_reliability_rate_l22
  FROM team_first f LEFT JOIN team_ranked p
    ON p.series_id = f.series_id AND p.team_key = f.team_key AND p.ord = f.first_ord - 1
)
, leak_free AS (
SELECT e.event_id, e.driver_number, d.avg_finish_l5, d.recent_dnf_count_l5, d.avg_racecraft_l22,
  CASE WHEN c.c_n > 0 AND d.all_n > 0
       THEN CAST(c.c_sum * d.all_n - d.all_sum * c.c_n AS DOUBLE) / CAST(c.c_n * d.all_n AS DOUBLE) + 0.0 END
    AS track_specialization_l22,
  tp.recent_car_pace_delta_l5, tp.team_avg_pace_delta_l22, tp.overall_reliability_rate_l22,
  f.qualifying_gap_to_pole, e.grid_position
FROM entries e
JOIN lf_driver d USING (event_id, driver_number)
JOIN lf_circuit c USING (event_id, driver_number)
JOIN features f USING (event_id, driver_number)
LEFT JOIN team_prev tp ON tp.event_id = e.event_id AND tp.series_id = e.series_id AND tp.team_key = e.team_key
)
