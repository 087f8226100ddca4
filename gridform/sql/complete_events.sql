SELECT event_id, series_id, season, round_no, event_name
FROM race_calendar
WHERE NOT is_testing
  AND event_id IN (SELECT event_id FROM race_results)
  AND event_id IN (SELECT event_id FROM quali_results)
