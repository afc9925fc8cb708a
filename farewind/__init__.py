"""Spark jobs that load flight, fare, weather and exchange-rate feeds into a travel data warehouse."""
