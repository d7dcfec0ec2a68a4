"""Storage for intermediate results and job output."""
