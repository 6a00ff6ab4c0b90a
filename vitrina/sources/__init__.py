"""Typed readers and writers of the shop tables."""
