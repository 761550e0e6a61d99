"""Typed scans of raw tables, prediction stores and table round trips."""
