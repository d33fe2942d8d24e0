"""Audit jobs: checks on stored amounts and documents, and sampling for manual review."""
