"""Load landed feeds and files into the raw tables, and repair those tables."""
