"""Typed readers and writers for the six booking tables and their request logs."""
