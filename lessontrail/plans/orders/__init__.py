"""Order analytics, membership maintenance and order-page abuse detection."""
