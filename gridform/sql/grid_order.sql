SELECT event_id, rank, driver_id, grid_position, qualifying_time FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY event_id ORDER BY grid_position NULLS LAST, driver_id, qualifying_time NULLS LAST) AS INTEGER) AS rank
  FROM upcoming_grid) WHERE rank <= 10
