WITH driven AS (
  SELECT DISTINCT c.series_id, c.season, c.round_no, r.event_id, TRY_CAST(r.driver_number AS BIGINT) AS driver_number,
         CAST(r.position AS INTEGER) AS place, CASE WHEN isnan(r.points) THEN 0 ELSE coalesce(r.points, 0) END AS points
  FROM race_results r JOIN race_calendar c USING (event_id)
  WHERE NOT c.is_testing AND r.abbreviation <> 'AI'
), races AS (
  SELECT DISTINCT series_id, season, round_no, event_id FROM driven
), so_far AS (
  SELECT a.event_id, d.driver_number, round(sum(d.points), 3) + 0.0 AS points,
         CAST(count(*) FILTER (WHERE d.place = 1) AS INTEGER) AS wins,
         list_transform(range(1, 100), lambda p: len(list_filter(list(d.place), lambda x: x = p))) AS places
  FROM races a JOIN driven d ON d.series_id = a.series_id AND d.season = a.season
    AND (d.round_no, d.event_id) <= (a.round_no, a.event_id)
  GROUP BY ALL
)
SELECT event_id, driver_number, points, wins,
       CAST(rank() OVER (PARTITION BY event_id ORDER BY points DESC, places DESC) AS INTEGER) AS standing
FROM so_far
