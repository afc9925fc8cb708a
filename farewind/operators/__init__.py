"""Generic, skew-tolerant ``DataFrame`` transformations parameterized by keys and sort order."""
