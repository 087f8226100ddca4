SELECT event_id, driver_number, least(q1_ms, q2_ms, q3_ms) AS qualifying_ms
FROM (SELECT DISTINCT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_number,
             {q1_ms} AS q1_ms, {q2_ms} AS q2_ms, {q3_ms} AS q3_ms FROM quali_results)
