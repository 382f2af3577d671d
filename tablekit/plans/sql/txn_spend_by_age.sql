-- Total amount per age by anniversary, for births from 1942-11-24 to 2022-10-30.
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
     - CASE WHEN date_of_birth + to_years(CAST(year(transaction_date) - year(date_of_birth) AS INTEGER)) > transaction_date
            THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM clean WHERE date_of_birth BETWEEN DATE '1942-11-24' AND DATE '2022-10-30')
SELECT age, CAST(sum(amount) AS DOUBLE) AS total_amount FROM aged GROUP BY age
