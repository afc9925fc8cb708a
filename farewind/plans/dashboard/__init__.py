"""Datasets that compare destinations across flights, fares, weather and exchange rates."""
