"""Whole jobs: building, checking and publishing the warehouse, loading pages,
refreshing stored tables."""
