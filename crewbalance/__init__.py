"""Crew workload analytics on Spark: who flies far more or less than their peers, and why."""
