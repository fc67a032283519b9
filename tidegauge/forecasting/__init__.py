"""Decomposition, forecasts and residual diagnostics for many series at once."""
