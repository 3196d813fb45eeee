"""Whole jobs built from operators: table-writing batch jobs, pages and named queries."""
