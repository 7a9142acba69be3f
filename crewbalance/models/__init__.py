"""Crew workload models. Each predictive model is evaluated on months held out from training."""
