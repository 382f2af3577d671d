-- Usage with no rate for its currency and month.
SELECT u.api_currency, CAST(date_trunc('month', u.usage_date) AS DATE) AS month,
       count(*) AS usage_rows, CAST(sum(CAST(u.billing_pre_tax_total AS DECIMAL(38, 10))) AS DOUBLE) AS amount
FROM cloud_usage u
WHERE NOT EXISTS (SELECT 1 FROM fx_rates r WHERE r.CurrencyCode = u.api_currency
                  AND date_trunc('month', CAST(r.Month AS DATE)) = date_trunc('month', u.usage_date))
GROUP BY 1, 2
