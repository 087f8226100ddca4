SELECT d.event_id, d.driver_id, d.grid_position, d.qualifying_time, d.qualifying_time - p.pole + 0.0 AS qualifying_gap_to_pole
FROM (SELECT DISTINCT * FROM upcoming_grid) d
LEFT JOIN (SELECT event_id, min(qualifying_time) AS pole FROM upcoming_grid GROUP BY 1) p USING (event_id)
