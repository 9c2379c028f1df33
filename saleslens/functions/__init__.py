"""Column expressions shared by the jobs: parsing, rounding, distributions, keyword rules."""
