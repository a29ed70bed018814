"""Features and reports over curated events, per tenant, product, page and visitor."""
