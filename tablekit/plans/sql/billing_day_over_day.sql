-- Dollar cost per usage day and the change from the previous day with usage.
WITH billing AS (
  SELECT u.usage_date, u.billing_pre_tax_total * r.USDPerUnit AS amount_usd
  FROM cloud_usage u
  LEFT JOIN cloud_platforms p ON p.Country = u.api_country
  LEFT JOIN fx_rates r ON r.CurrencyCode = u.api_currency
       AND date_trunc('month', CAST(r.Month AS DATE)) = date_trunc('month', u.usage_date)),
days AS (SELECT usage_date, CAST(sum(CAST(amount_usd AS DECIMAL(38, 10))) AS DOUBLE) AS cost_usd FROM billing GROUP BY 1)
SELECT usage_date, cost_usd, lag(cost_usd) OVER w AS previous_cost_usd,
       cost_usd - lag(cost_usd) OVER w AS change_usd,
       CASE WHEN lag(cost_usd) OVER w <> 0 THEN (cost_usd - lag(cost_usd) OVER w) / lag(cost_usd) OVER w END AS change_ratio
FROM days WINDOW w AS (ORDER BY usage_date)
