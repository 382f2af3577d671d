-- Customers scored from 1 to 5 by the share of customers with a smaller value.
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
per_customer AS (
  SELECT customer_id, max(transaction_date) AS last_purchase, count(DISTINCT transaction_date) AS visits,
         CAST(round(sum(amount), 2) AS DOUBLE) AS total_spent FROM clean GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER () AS INTEGER) AS visits_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM per_customer
