"""Ledger maintenance jobs: storage layout, lookups and row-level changes."""
