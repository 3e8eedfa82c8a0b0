"""The weekly refresh of all marts, and cross-mart data quality checks."""
