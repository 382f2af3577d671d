-- Dollar cost at every level of the meter hierarchy.
WITH billing AS (
  SELECT u.api_country, u.api_currency, u.customer_id, u.customer_name, u.meter_category, u.meter_name,
         u.meter_sub_category, u.publisher_name, u.usage_date, u.billing_pre_tax_total AS amount,
         p.Plataforma AS plataforma, r.USDPerUnit AS usd_per_unit, u.billing_pre_tax_total * r.USDPerUnit AS amount_usd
  FROM cloud_usage u
  LEFT JOIN cloud_platforms p ON p.Country = u.api_country
  LEFT JOIN fx_rates r ON r.CurrencyCode = u.api_currency
       AND date_trunc('month', CAST(r.Month AS DATE)) = date_trunc('month', u.usage_date))
SELECT 0 AS level, NULL AS meter_category, NULL AS meter_sub_category, NULL AS meter_name, CAST(sum(CAST(amount_usd AS DECIMAL(38, 10))) AS DOUBLE) AS cost_usd FROM billing
UNION ALL
SELECT 1, meter_category, NULL, NULL, CAST(sum(CAST(amount_usd AS DECIMAL(38, 10))) AS DOUBLE) FROM billing GROUP BY meter_category
UNION ALL
SELECT 2, meter_category, meter_sub_category, NULL, CAST(sum(CAST(amount_usd AS DECIMAL(38, 10))) AS DOUBLE) FROM billing GROUP BY 2, 3
UNION ALL
SELECT 3, meter_category, meter_sub_category, meter_name, CAST(sum(CAST(amount_usd AS DECIMAL(38, 10))) AS DOUBLE) FROM billing GROUP BY 2, 3, 4
