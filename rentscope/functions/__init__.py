"""Column expressions shared by the jobs: parsers, rounding and tail probabilities."""
