WITH -- @entries
-- @features
-- @split
-- @vocab
-- @upcoming
SELECT * FROM entrant_rows
