"""Storage for job results and intermediate data."""
