"""Reports on revenue, orders, products and customers, built on the validated models."""
