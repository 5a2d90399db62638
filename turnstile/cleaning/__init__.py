"""Build the clean table from raw matches: data quality rules, imputation and leakage-free features."""
