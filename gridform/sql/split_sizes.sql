WITH -- @entries
-- @split
SELECT split, count(*) AS n FROM split GROUP BY 1
