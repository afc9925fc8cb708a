"""Fare analysis: price levels, distributions and reconciliation with the flight schedule."""
