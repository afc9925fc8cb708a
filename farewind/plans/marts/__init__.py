"""The five data marts that the dashboard reads: coordinates, exchange rates, weather, routes and priced departures."""
