"""Jobs that produce estimates rather than booked amounts: data sketches, fitted models and forecasts."""
