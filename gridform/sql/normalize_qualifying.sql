SELECT event_id, driver_id, driver, constructor, constructor_id, grid_position,
       q1_ms, q2_ms, q3_ms, least(q1_ms, q2_ms, q3_ms) AS qualifying_ms
FROM (
  SELECT DISTINCT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_id, abbreviation AS driver,
         team_name AS constructor, team_id AS constructor_id, CAST(position AS INTEGER) AS grid_position,
         {q1_ms} AS q1_ms, {q2_ms} AS q2_ms, {q3_ms} AS q3_ms
  FROM quali_results
)
