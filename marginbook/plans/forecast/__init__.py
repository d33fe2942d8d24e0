"""Operating forecast runs, period close, and pre- and post-run checks."""
