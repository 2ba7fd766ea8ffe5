"""End-to-end jobs that read input, chain operators and write output."""
