WITH -- @entries
-- @features
-- @leak_free
, inputs AS (
  SELECT e.season, CAST(l.avg_finish_l5 AS DOUBLE) AS avg_finish_l5,
         CAST(l.recent_dnf_count_l5 AS DOUBLE) AS recent_dnf_count_l5,
         l.avg_racecraft_l22, l.track_specialization_l22, l.recent_car_pace_delta_l5,
         l.team_avg_pace_delta_l22, l.overall_reliability_rate_l22, l.qualifying_gap_to_pole,
         CAST(l.grid_position AS DOUBLE) AS grid_position
  FROM leak_free l JOIN entries e USING (event_id, driver_number)
), cells AS (
  FROM inputs UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE season)))
), pairs AS (
  SELECT s.season, c.feature, c.season = s.season AS is_current, round(c.value, 6) + 0.0 AS value
  FROM cells c JOIN (SELECT DISTINCT season FROM entries WHERE season > (SELECT min(season) FROM entries)) s
    ON c.season <= s.season
), missing AS (
  SELECT season, feature,
         count(*) FILTER (WHERE NOT is_current AND value IS NULL) / count(*) FILTER (WHERE NOT is_current) AS past_missing,
         count(*) FILTER (WHERE is_current AND value IS NULL) / count(*) FILTER (WHERE is_current) AS current_missing,
         count(value) FILTER (WHERE NOT is_current) AS past_n, count(value) FILTER (WHERE is_current) AS current_n
  FROM pairs GROUP BY ALL
), steps AS (
  SELECT season, feature,
         count(*) FILTER (WHERE NOT is_current) OVER upto AS past_upto, count(*) FILTER (WHERE is_current) OVER upto AS current_upto
  FROM pairs WHERE value IS NOT NULL
  WINDOW upto AS (PARTITION BY season, feature ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT m.season, m.feature, m.past_missing, m.current_missing,
       max(CASE WHEN past_n > 0 AND current_n > 0 THEN abs(past_upto / past_n - current_upto / current_n) END) AS drift
FROM missing m LEFT JOIN steps s USING (season, feature)
GROUP BY ALL
