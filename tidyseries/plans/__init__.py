"""End-to-end jobs that chain operators and write their outputs."""
