"""Reports: the line-level profit report, and the statements and analyses that aggregate it."""
