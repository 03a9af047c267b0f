"""Readers for landing tables, raw service responses and text lists."""
