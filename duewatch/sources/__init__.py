"""Data I/O: declared schemas, batch and stream readers, sinks and the result store."""
