"""Relational building blocks: loading, staging, marts, checks and reports."""
