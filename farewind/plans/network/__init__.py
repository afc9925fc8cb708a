"""Geospatial and graph analysis of airports and routes."""
