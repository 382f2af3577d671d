-- Dollar cost per category, subcategory, meter and month.
WITH billing AS (
  SELECT u.api_country, u.api_currency, u.customer_id, u.customer_name, u.meter_category, u.meter_name,
         u.meter_sub_category, u.publisher_name, u.usage_date, u.billing_pre_tax_total AS amount,
         p.Plataforma AS plataforma, r.USDPerUnit AS usd_per_unit, u.billing_pre_tax_total * r.USDPerUnit AS amount_usd
  FROM cloud_usage u
  LEFT JOIN cloud_platforms p ON p.Country = u.api_country
  LEFT JOIN fx_rates r ON r.CurrencyCode = u.api_currency
       AND date_trunc('month', CAST(r.Month AS DATE)) = date_trunc('month', u.usage_date))
SELECT meter_category, meter_sub_category, meter_name, CAST(date_trunc('month', usage_date) AS DATE) AS month,
       CAST(sum(CAST(amount_usd AS DECIMAL(38, 10))) AS DOUBLE) AS cost_usd
FROM billing GROUP BY 1, 2, 3, 4
