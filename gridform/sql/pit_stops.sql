WITH laps AS (
  SELECT DISTINCT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_number, lap_number, pit_in_time_ms, pit_out_time_ms
  FROM lap_times WHERE event_id IN (SELECT event_id FROM race_calendar WHERE NOT is_testing)
)
SELECT i.event_id, i.driver_number,
       CAST(row_number() OVER (PARTITION BY i.event_id, i.driver_number ORDER BY i.lap_number) AS INTEGER) AS stop_no,
       i.lap_number, (o.pit_out_time_ms - i.pit_in_time_ms) / 1000.0 AS pit_lane_seconds
FROM laps i LEFT JOIN laps o
  ON o.event_id = i.event_id AND o.driver_number = i.driver_number AND o.lap_number = i.lap_number + 1
WHERE i.pit_in_time_ms IS NOT NULL
