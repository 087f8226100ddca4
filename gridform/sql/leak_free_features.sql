WITH -- @entries
-- @features
-- @leak_free
SELECT * FROM leak_free
