"""Reference lists from the airport, city and country catalogs, used to maintain the bridge table manually."""
