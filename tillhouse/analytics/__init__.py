"""Star schema analytics beyond the standard reports: customers, assortment, trends, estimates."""
