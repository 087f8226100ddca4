races AS (
  SELECT event_id, series_id, season, round_no,
         CAST(season AS VARCHAR) || '_' || CAST(round_no AS VARCHAR) AS race_id,
         event_name AS circuit_name
  FROM race_calendar
  WHERE NOT is_testing
    AND event_id IN (SELECT event_id FROM race_results)
    AND event_id IN (SELECT event_id FROM quali_results)
), res AS (
  SELECT DISTINCT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_number,
         abbreviation AS driver, team_name AS constructor, team_id,
         CAST(position AS INTEGER) AS finish_position, status
  FROM race_results
), qual AS (
  SELECT event_id, driver_number, grid_position, least(q1_ms, q2_ms, q3_ms) AS qualifying_ms
  FROM (
    SELECT DISTINCT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_number,
           CAST(position AS INTEGER) AS grid_position,
           {q1_ms} AS q1_ms, {q2_ms} AS q2_ms, {q3_ms} AS q3_ms
    FROM quali_results
  )
), laps AS (
  SELECT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_number,
         min(lap_time_ms) AS fastest_lap_ms,
         min(CASE WHEN pit_in_time_ms IS NOT NULL AND pit_out_time_ms IS NOT NULL
                  THEN pit_out_time_ms - pit_in_time_ms END) / 1000.0 AS pit_stop_duration
  FROM lap_times GROUP BY 1, 2
), entries AS (
  SELECT r.event_id, ra.series_id, ra.season, ra.round_no, ra.race_id, ra.circuit_name,
         r.driver_number, r.driver, r.constructor, coalesce(r.team_id, r.constructor) AS team_key,
         r.status, r.finish_position, q.grid_position, q.qualifying_ms,
         l.fastest_lap_ms, l.pit_stop_duration
  FROM res r
  JOIN races ra ON ra.event_id = r.event_id
  LEFT JOIN qual q ON q.event_id = r.event_id AND q.driver_number = r.driver_number
  LEFT JOIN laps l ON l.event_id = r.event_id AND l.driver_number = r.driver_number
)
