-- Dollar cost per customer, country and calendar period, and its change from the period before.
WITH billing AS (
  SELECT u.api_country, u.api_currency, u.customer_id, u.customer_name, u.meter_category, u.meter_name,
         u.meter_sub_category, u.publisher_name, u.usage_date, u.billing_pre_tax_total AS amount,
         p.Plataforma AS plataforma, r.USDPerUnit AS usd_per_unit, u.billing_pre_tax_total * r.USDPerUnit AS amount_usd
  FROM cloud_usage u
  LEFT JOIN cloud_platforms p ON p.Country = u.api_country
  LEFT JOIN fx_rates r ON r.CurrencyCode = u.api_currency
       AND date_trunc('month', CAST(r.Month AS DATE)) = date_trunc('month', u.usage_date)),
costs AS (
  SELECT customer_name, api_country, unit, CAST(date_trunc(unit, usage_date) AS DATE) AS period_start,
         sum(CAST(amount_usd AS DECIMAL(38, 10))) AS cost
  FROM billing, (VALUES ('month'), ('quarter'), ('year')) units(unit) GROUP BY ALL)
SELECT c.customer_name, c.api_country, c.unit, c.period_start, CAST(c.cost AS DOUBLE) AS cost_usd,
       CAST(p.cost AS DOUBLE) AS previous_usd, CAST(c.cost - p.cost AS DOUBLE) AS change_usd
FROM costs c LEFT JOIN costs p ON p.customer_name = c.customer_name AND p.api_country = c.api_country AND p.unit = c.unit
 AND p.period_start + CASE c.unit WHEN 'month' THEN INTERVAL 1 MONTH WHEN 'quarter' THEN INTERVAL 3 MONTH ELSE INTERVAL 1 YEAR END = c.period_start
