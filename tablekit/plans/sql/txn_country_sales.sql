-- Total sales per known country in the 2022 range, on typed but unfiltered rows.
WITH typed AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(transaction_date AS DATE) AS transaction_date,
         brand_name, sector, gender,
         CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END AS date_of_birth,
         country, CAST(no_of_scans AS INTEGER) AS no_of_scans, CAST(amount_spent AS DOUBLE) AS amount_spent,
         CAST(amount_spent AS DECIMAL(38, 10)) AS amount
  FROM purchases),
per_country AS (
  SELECT country, CAST(sum(amount) AS DOUBLE) AS total_sales FROM typed
  WHERE transaction_date BETWEEN DATE '2022-01-02' AND DATE '2022-12-31' AND country IS NOT NULL
  GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, country) AS INTEGER) AS position, country, total_sales
FROM per_country
