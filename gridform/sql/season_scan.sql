SELECT c.event_id, c.series_id, c.season, c.round_no, c.event_name,
       CAST(coalesce(r.n, 0) AS BIGINT) AS results_rows,
       CAST(coalesce(q.n, 0) AS BIGINT) AS quali_rows,
       CAST(coalesce(l.n, 0) AS BIGINT) AS lap_rows
FROM race_calendar c
LEFT JOIN (SELECT event_id, count(*) AS n FROM race_results GROUP BY 1) r USING (event_id)
LEFT JOIN (SELECT event_id, count(*) AS n FROM quali_results GROUP BY 1) q USING (event_id)
LEFT JOIN (SELECT event_id, count(*) AS n FROM lap_times GROUP BY 1) l USING (event_id)
WHERE c.season BETWEEN 2022 AND 2025 AND NOT c.is_testing
