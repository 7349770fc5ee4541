"""Market analytics on the catalog: prices, stock levels and trends."""
