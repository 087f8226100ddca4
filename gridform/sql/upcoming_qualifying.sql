SELECT q.event_id, q.driver_id, CAST(q.grid_position AS DOUBLE) AS grid_position,
       coalesce(q.q3_ms, q.q2_ms, q.q1_ms) / 1000.0 AS qualifying_time,
       CAST(c.season AS VARCHAR) || '_' || CAST(c.round_no AS VARCHAR) AS race_id, c.event_name AS circuit_name
FROM (SELECT DISTINCT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_id, abbreviation, team_name, team_id,
             CAST(position AS INTEGER) AS grid_position, {q1_ms} AS q1_ms, {q2_ms} AS q2_ms, {q3_ms} AS q3_ms
      FROM quali_results) q
JOIN race_calendar c USING (event_id)
WHERE NOT c.is_testing
