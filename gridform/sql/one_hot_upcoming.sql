WITH -- @entries
-- @features
-- @split
-- @vocab
-- @upcoming
SELECT event_id, circuit_name, circuit_slot, circuit_slot IS NOT NULL AS circuit_known FROM upcoming_vocab
