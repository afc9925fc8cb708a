"""Weather forecast summaries, revision history and accuracy metrics."""
