SELECT * EXCLUDE (avg_order_value_usd, days_since_last_order) FROM mart_customer_lifetime_value
