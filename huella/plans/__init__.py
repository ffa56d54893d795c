"""Warehouse jobs composed from the operators: dimensions, facts, reports,
series, forecasts, mining and loads."""
