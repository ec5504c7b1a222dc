"""Typed readers and writers for the stored inputs and outputs."""
