"""Feed ingestion: plan requests, fetch responses and inspect landed data before it is loaded."""
