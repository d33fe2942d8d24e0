"""Ingestion of delivered invoice lines, and schema migrations that add columns or change types."""
