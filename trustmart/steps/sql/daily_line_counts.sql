SELECT date_day, order_lines FROM mart_daily_revenue
