"""Customer feature computation: rolling 7-day features, the three nightly features, and their backfills and repairs."""
