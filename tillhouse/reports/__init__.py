"""Star schema reports by product, customer, month, store, supplier, seller and product quality."""
