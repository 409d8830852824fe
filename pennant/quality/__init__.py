"""Data quality checks for delivered files, source tables and published results. Every report is a DataFrame."""
