SELECT event_id, CAST(season AS VARCHAR) || '_' || CAST(round_no AS VARCHAR) AS race_id FROM race_calendar
