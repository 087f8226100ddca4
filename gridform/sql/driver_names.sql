WITH -- @entries
-- @features
-- @split
-- @vocab
-- @upcoming
SELECT t.event_id, t.driver_id, coalesce(r.code, 'Driver_' || CAST(t.driver_id AS VARCHAR)) AS code FROM targets t LEFT JOIN (SELECT series_id, season, car_number, min(abbreviation) AS code FROM car_roster GROUP BY ALL) r ON r.series_id = t.series_id AND r.season = t.t_season AND r.car_number = t.driver_id
