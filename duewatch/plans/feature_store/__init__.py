"""The feature store: feature views, point-in-time lookups, materialization, maintenance and monitoring."""
