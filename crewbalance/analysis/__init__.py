"""Workload and fairness analyses built on the labelled roster and flight legs."""
