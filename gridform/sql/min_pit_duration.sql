SELECT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_number,
       min(pit_out_time_ms - pit_in_time_ms) / 1000.0 AS pit_stop_duration
FROM lap_times WHERE pit_in_time_ms IS NOT NULL AND pit_out_time_ms IS NOT NULL
GROUP BY 1, 2
