WITH res AS (
  SELECT DISTINCT event_id, TRY_CAST(driver_number AS BIGINT) AS car FROM race_results
), qual AS (
  SELECT event_id, TRY_CAST(driver_number AS BIGINT) AS car, max(least({q1_ms}, {q2_ms}, {q3_ms})) AS best
  FROM quali_results GROUP BY ALL
), lap AS (
  SELECT DISTINCT event_id, TRY_CAST(driver_number AS BIGINT) AS car FROM lap_times
), cars AS (
  SELECT event_id, car FROM res UNION SELECT event_id, car FROM qual UNION SELECT event_id, car FROM lap
), events AS (
  SELECT event_id FROM cars UNION SELECT event_id FROM race_calendar
)
SELECT e.event_id, c.season,
  CASE WHEN c.event_id IS NULL THEN 'not in calendar'
       WHEN e.event_id NOT IN (SELECT event_id FROM res) AND e.event_id NOT IN (SELECT event_id FROM qual) THEN 'no sessions'
       WHEN e.event_id NOT IN (SELECT event_id FROM res) THEN 'no results'
       WHEN e.event_id NOT IN (SELECT event_id FROM qual) THEN 'no qualifying'
       ELSE 'kept' END AS outcome,
  count(k.car) AS cars,
  count(k.car) - count(r.car) AS without_result,
  count(k.car) - count(q.car) AS without_qualifying,
  count(k.car) - count(l.car) AS without_laps,
  count(q.car) - count(q.best) AS without_time
FROM events e
LEFT JOIN race_calendar c USING (event_id)
LEFT JOIN cars k ON k.event_id = e.event_id
LEFT JOIN res r ON r.event_id = k.event_id AND r.car = k.car
LEFT JOIN qual q ON q.event_id = k.event_id AND q.car = k.car
LEFT JOIN lap l ON l.event_id = k.event_id AND l.car = k.car
WHERE c.is_testing IS NOT TRUE
GROUP BY ALL
