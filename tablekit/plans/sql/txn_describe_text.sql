-- Count, distinct values, most frequent value and its frequency per text column.
WITH cols AS (
  SELECT 'transaction_date' AS column_name, transaction_date AS value FROM purchases
  UNION ALL SELECT 'brand_name', brand_name FROM purchases
  UNION ALL SELECT 'sector', sector FROM purchases
  UNION ALL SELECT 'gender', gender FROM purchases
  UNION ALL SELECT 'date_of_birth', date_of_birth FROM purchases
  UNION ALL SELECT 'country', country FROM purchases),
freq AS (SELECT column_name, value, count(*) AS freq FROM cols WHERE value IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY freq DESC, value COLLATE "C") AS rn FROM freq),
names AS (SELECT * FROM (VALUES ('transaction_date'), ('brand_name'), ('sector'), ('gender'), ('date_of_birth'), ('country')) v(column_name)),
stats AS (SELECT column_name, sum(freq) AS n, count(*) AS distinct_values FROM freq GROUP BY column_name)
SELECT n.column_name, CAST(coalesce(s.n, 0) AS BIGINT) AS n, coalesce(s.distinct_values, 0) AS distinct_values,
       r.value AS top, r.freq
FROM names n LEFT JOIN stats s USING (column_name) LEFT JOIN ranked r ON r.column_name = n.column_name AND r.rn = 1
