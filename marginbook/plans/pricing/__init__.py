"""Base price lookups, price history, and checks for sales that deviate from the base price."""
