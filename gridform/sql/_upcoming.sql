, entrants AS (
  SELECT event_id, driver_id, grid_position, qualifying_time, race_id, circuit_name FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, driver_id
                                 ORDER BY grid_position NULLS LAST, qualifying_time NULLS LAST) AS rn
    FROM upcoming_grid) WHERE rn = 1
), targets AS (
  SELECT e.*, c.series_id,
         CAST(split_part(e.race_id, '_', 1) AS INTEGER) AS t_season,
         CAST(split_part(e.race_id, '_', 2) AS INTEGER) AS t_round
  FROM entrants e LEFT JOIN race_calendar c USING (event_id)
), hist AS (
  SELECT t.event_id, t.driver_id, f.event_id AS history_event_id, f.finish_position, f.status,
         f.avg_racecraft_l22, f.track_specialization_l22, f.team_avg_pace_delta_l22,
         f.overall_reliability_rate_l22, f.recent_car_pace_delta_l5,
         row_number() OVER (PARTITION BY t.event_id, t.driver_id
                            ORDER BY f.season DESC, f.round_no DESC, f.event_id DESC) AS rn
  FROM targets t JOIN features f
    ON f.series_id = t.series_id AND f.driver_number = t.driver_id
   AND (f.season < t.t_season OR (f.season = t.t_season AND f.round_no < t.t_round))
), asof_hist AS (
  SELECT t.event_id, t.driver_id,
         avg(h.finish_position) FILTER (WHERE h.rn <= 5) AS avg_finish_l5,
         CAST(count(*) FILTER (WHERE h.rn <= 5 AND h.status = 'DNF') AS INTEGER) AS recent_dnf_count_l5,
         avg(h.avg_racecraft_l22) FILTER (WHERE h.rn <= 22) + 0.0 AS avg_racecraft_l22,
         avg(h.track_specialization_l22) FILTER (WHERE h.rn <= 22) + 0.0 AS track_specialization_l22,
         avg(h.team_avg_pace_delta_l22) FILTER (WHERE h.rn <= 22) + 0.0 AS team_avg_pace_delta_l22,
         avg(h.overall_reliability_rate_l22) FILTER (WHERE h.rn <= 22) + 0.0 AS overall_reliability_rate_l22,
         avg(h.recent_car_pace_delta_l5) FILTER (WHERE h.rn <= 5) + 0.0 AS recent_car_pace_delta_l5
  FROM targets t LEFT JOIN hist h ON h.event_id = t.event_id AND h.driver_id = t.driver_id
  GROUP BY 1, 2
), upcoming_vocab AS (
  SELECT u.event_id, u.circuit_name, v.circuit_slot
  FROM (SELECT DISTINCT event_id, circuit_name FROM upcoming_grid) u LEFT JOIN vocab v USING (circuit_name)
), entrant_rows AS (
  SELECT t.event_id, t.driver_id, a.avg_finish_l5, a.recent_dnf_count_l5, a.avg_racecraft_l22,
         a.track_specialization_l22, a.recent_car_pace_delta_l5, a.team_avg_pace_delta_l22,
         a.overall_reliability_rate_l22,
         t.qualifying_time - (SELECT min(g.qualifying_time) FROM upcoming_grid g WHERE g.event_id = t.event_id) + 0.0
           AS qualifying_gap_to_pole,
         t.grid_position, uv.circuit_slot
  FROM targets t JOIN asof_hist a USING (event_id, driver_id)
  LEFT JOIN upcoming_vocab uv ON uv.event_id = t.event_id AND uv.circuit_name = t.circuit_name
), imputed AS (
  SELECT r.event_id, r.driver_id,
         coalesce(r.avg_finish_l5, m.avg_finish_l5) AS avg_finish_l5,
         coalesce(CAST(r.recent_dnf_count_l5 AS DOUBLE), m.recent_dnf_count_l5) AS recent_dnf_count_l5,
         coalesce(r.avg_racecraft_l22, m.avg_racecraft_l22) AS avg_racecraft_l22,
         coalesce(r.track_specialization_l22, m.track_specialization_l22) AS track_specialization_l22,
         coalesce(r.recent_car_pace_delta_l5, m.recent_car_pace_delta_l5) AS recent_car_pace_delta_l5,
         coalesce(r.team_avg_pace_delta_l22, m.team_avg_pace_delta_l22) AS team_avg_pace_delta_l22,
         coalesce(r.overall_reliability_rate_l22, m.overall_reliability_rate_l22) AS overall_reliability_rate_l22,
         coalesce(r.qualifying_gap_to_pole, m.qualifying_gap_to_pole) AS qualifying_gap_to_pole,
         coalesce(r.grid_position, m.grid_position) AS grid_position,
         r.circuit_slot
  FROM entrant_rows r JOIN (
    SELECT event_id,
           median(avg_finish_l5) AS avg_finish_l5, median(CAST(recent_dnf_count_l5 AS DOUBLE)) AS recent_dnf_count_l5,
           median(avg_racecraft_l22) AS avg_racecraft_l22, median(track_specialization_l22) AS track_specialization_l22,
           median(recent_car_pace_delta_l5) AS recent_car_pace_delta_l5,
           median(team_avg_pace_delta_l22) AS team_avg_pace_delta_l22,
           median(overall_reliability_rate_l22) AS overall_reliability_rate_l22,
           median(qualifying_gap_to_pole) AS qualifying_gap_to_pole, median(grid_position) AS grid_position
    FROM entrant_rows GROUP BY 1) m USING (event_id)
)
