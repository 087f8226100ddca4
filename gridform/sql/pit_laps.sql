SELECT DISTINCT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_number, lap_number, pit_in_time_ms, pit_out_time_ms
FROM lap_times WHERE pit_in_time_ms IS NOT NULL AND pit_out_time_ms IS NOT NULL
