"""Core data model: schedule lines, legs, monthly hours, cohorts, labels and KPIs."""
