WITH -- @entries
-- @split
-- @vocab
SELECT s.event_id, s.driver_number, s.circuit_name, v.circuit_slot,
       CAST((SELECT count(*) FROM vocab) AS INTEGER) AS n_circuits
FROM split s LEFT JOIN vocab v USING (circuit_name)
