SELECT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_number, min(lap_time_ms) AS fastest_lap_ms
FROM lap_times GROUP BY 1, 2
