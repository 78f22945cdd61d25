-- The last rate published for each currency and day.
SELECT upper(trim(currency, ' ')) AS code, rate_date, first(usd_rate ORDER BY published_at DESC, usd_rate DESC) AS rate
FROM fx_rates
WHERE usd_rate IS NOT NULL
GROUP BY ALL
