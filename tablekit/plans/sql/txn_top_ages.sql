-- Five ages at purchase (completed years) with the largest rounded mean amount.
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
aged AS (
  SELECT *, CAST(year(transaction_date) - year(date_of_birth)
     - CASE WHEN month(transaction_date) < month(date_of_birth)
              OR (month(transaction_date) = month(date_of_birth) AND day(transaction_date) < day(date_of_birth))
            THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM clean),
per_age AS (SELECT age, CAST((CAST(sum(amount) * 10000000000 AS HUGEINT) * 200 + count(*) * 10000000000) // (2 * count(*) * 10000000000) AS DOUBLE) / 100 AS avg_spent FROM aged GROUP BY age)
SELECT CAST(row_number() OVER (ORDER BY avg_spent DESC, age ASC NULLS LAST) AS INTEGER) AS rank, age, avg_spent
FROM per_age ORDER BY avg_spent DESC, age ASC NULLS LAST LIMIT 5
