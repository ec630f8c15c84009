"""Current and historical market analytics on offer prices, stock and distributors."""
