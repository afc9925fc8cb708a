"""Data-quality checks for the feeds, the stored tables and the bridge table that joins them."""
