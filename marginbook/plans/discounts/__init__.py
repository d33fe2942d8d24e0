"""Accounting, timing analysis and alternative allocations for discounts and offset expenses."""
