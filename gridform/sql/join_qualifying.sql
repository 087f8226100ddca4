WITH -- @entries
SELECT r.event_id, r.driver_number, r.driver, r.constructor, r.finish_position, r.status,
       q.grid_position, q.qualifying_ms
FROM res r LEFT JOIN qual q USING (event_id, driver_number)
