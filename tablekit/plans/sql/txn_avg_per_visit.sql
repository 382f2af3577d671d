-- Mean spend per visit (customer and date).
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
visits AS (SELECT customer_id, transaction_date, sum(amount) AS spend FROM clean GROUP BY 1, 2)
SELECT CAST((CAST(sum(spend) * 10000000000 AS HUGEINT) * 200 + count(*) * 10000000000) // (2 * count(*) * 10000000000) AS DOUBLE) / 100 AS avg_spend_per_visit FROM visits
