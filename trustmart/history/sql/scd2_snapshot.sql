SELECT * FROM customers_snapshot
