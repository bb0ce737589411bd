"""Report and sales exports for document, key-value, wide-column and graph stores."""
