-- Dollar cost per customer and country, months side by side.
WITH billing AS (
  SELECT u.api_country, u.api_currency, u.customer_id, u.customer_name, u.meter_category, u.meter_name,
         u.meter_sub_category, u.publisher_name, u.usage_date, u.billing_pre_tax_total AS amount,
         p.Plataforma AS plataforma, r.USDPerUnit AS usd_per_unit, u.billing_pre_tax_total * r.USDPerUnit AS amount_usd
  FROM cloud_usage u
  LEFT JOIN cloud_platforms p ON p.Country = u.api_country
  LEFT JOIN fx_rates r ON r.CurrencyCode = u.api_currency
       AND date_trunc('month', CAST(r.Month AS DATE)) = date_trunc('month', u.usage_date))
SELECT customer_name, api_country,
       CAST(sum(CAST(amount_usd AS DECIMAL(38, 10))) FILTER (WHERE date_trunc('month', usage_date) = DATE '2023-10-01') AS DOUBLE) AS usd_2023_10,
       CAST(sum(CAST(amount_usd AS DECIMAL(38, 10))) FILTER (WHERE date_trunc('month', usage_date) = DATE '2023-11-01') AS DOUBLE) AS usd_2023_11,
       CAST(sum(CAST(amount_usd AS DECIMAL(38, 10))) FILTER (WHERE date_trunc('month', usage_date) = DATE '2023-12-01') AS DOUBLE) AS usd_2023_12
FROM billing GROUP BY 1, 2
