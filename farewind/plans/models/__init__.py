"""Models fitted on historical data. Functions that take a cutoff train only on rows before it."""
