"""End-to-end jobs that read input data and write datasets, models and reports."""
