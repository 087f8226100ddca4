, vocab AS (
  SELECT circuit_name, CAST(row_number() OVER (ORDER BY circuit_name) - 1 AS INTEGER) AS circuit_slot
  FROM (SELECT DISTINCT circuit_name FROM split WHERE split = 'train')
)
