SELECT event_id, driver_number,
       CASE WHEN status IS NOT DISTINCT FROM 'Finished' THEN 1 ELSE 0 END AS is_finished,
       CASE WHEN status IS NOT DISTINCT FROM 'Finished' THEN 0 ELSE 1 END AS is_dnf
FROM (SELECT DISTINCT event_id, TRY_CAST(driver_number AS BIGINT) AS driver_number, status FROM race_results)
