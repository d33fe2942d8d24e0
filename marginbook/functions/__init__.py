"""Column expressions for exact monetary arithmetic, accounting periods, string parsing and report measures."""
