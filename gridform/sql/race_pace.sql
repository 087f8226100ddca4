WITH clean AS (
  SELECT DISTINCT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_number, lap_number, lap_time_ms
  FROM lap_times
  WHERE event_id IN (SELECT event_id FROM race_calendar WHERE NOT is_testing)
    AND lap_time_ms IS NOT NULL AND pit_in_time_ms IS NULL AND pit_out_time_ms IS NULL AND track_status = '1'
), field AS (
  SELECT event_id, lap_number, median(lap_time_ms) AS field_ms FROM clean GROUP BY ALL
)
SELECT event_id, driver_number, count(*) AS clean_laps, median(lap_time_ms) AS median_ms,
       median(lap_time_ms - field_ms) + 0.0 AS gap_ms
FROM clean JOIN field USING (event_id, lap_number)
GROUP BY ALL
