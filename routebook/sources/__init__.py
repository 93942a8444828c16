"""Typed readers and writers for snapshot tables, the request log and exports."""
