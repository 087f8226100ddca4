WITH -- @entries
SELECT event_id, driver_number, CASE WHEN finish_position BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS is_podium FROM entries
