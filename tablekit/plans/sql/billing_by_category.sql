-- Dollar cost per category and month, with the category's rank by total cost.
WITH billing AS (
  SELECT u.api_country, u.api_currency, u.customer_id, u.customer_name, u.meter_category, u.meter_name,
         u.meter_sub_category, u.publisher_name, u.usage_date, u.billing_pre_tax_total AS amount,
         p.Plataforma AS plataforma, r.USDPerUnit AS usd_per_unit, u.billing_pre_tax_total * r.USDPerUnit AS amount_usd
  FROM cloud_usage u
  LEFT JOIN cloud_platforms p ON p.Country = u.api_country
  LEFT JOIN fx_rates r ON r.CurrencyCode = u.api_currency
       AND date_trunc('month', CAST(r.Month AS DATE)) = date_trunc('month', u.usage_date)),
totals AS (SELECT meter_category, CAST(sum(CAST(amount_usd AS DECIMAL(38, 10))) AS DOUBLE) AS total FROM billing GROUP BY 1),
ranked AS (SELECT meter_category, CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, meter_category ASC NULLS LAST) AS INTEGER) AS category_position FROM totals)
SELECT b.meter_category, CAST(date_trunc('month', b.usage_date) AS DATE) AS month, CAST(sum(CAST(b.amount_usd AS DECIMAL(38, 10))) AS DOUBLE) AS cost_usd,
       any_value(r.category_position) AS category_position
FROM billing b JOIN ranked r ON b.meter_category IS NOT DISTINCT FROM r.meter_category
GROUP BY 1, 2
