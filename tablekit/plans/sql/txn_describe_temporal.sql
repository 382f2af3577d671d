-- Count, mean, minimum, interpolated quartiles and maximum of the date columns.
WITH typed AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(transaction_date AS DATE) AS transaction_date,
         brand_name, sector, gender,
         CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END AS date_of_birth,
         country, CAST(no_of_scans AS INTEGER) AS no_of_scans, CAST(amount_spent AS DOUBLE) AS amount_spent,
         CAST(amount_spent AS DECIMAL(38, 10)) AS amount
  FROM purchases),
clean AS (
  SELECT * FROM typed
  WHERE date_of_birth IS NULL OR date_of_birth BETWEEN DATE '1912-01-01' AND DATE '2008-01-01'),
cols AS (
  SELECT 'transaction_date' AS column_name, 0 AS o, epoch_us(CAST(transaction_date AS TIMESTAMP)) AS v FROM clean
  UNION ALL
  SELECT 'date_of_birth', 1, epoch_us(CAST(date_of_birth AS TIMESTAMP)) FROM clean),
stats AS (
  SELECT column_name, o, count(v) AS n, sum(CAST(v AS HUGEINT)) AS s, min(v) AS mn, max(v) AS mx,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
  FROM cols GROUP BY column_name, o)
SELECT column_name, n,
       make_timestamp(CAST(floor(CAST(s AS DOUBLE) / n) AS BIGINT)) AS mean,
       make_timestamp(mn) AS min,
       make_timestamp(CAST(floor(q1) AS BIGINT)) AS q25,
       make_timestamp(CAST(floor(q2) AS BIGINT)) AS q50,
       make_timestamp(CAST(floor(q3) AS BIGINT)) AS q75,
       make_timestamp(mx) AS max
FROM stats
