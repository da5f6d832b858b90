"""Typed readers for the raw tables."""
