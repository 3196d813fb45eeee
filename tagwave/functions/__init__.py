"""Column expressions shared by the operators: tokens, tags, time buckets, ticks."""
