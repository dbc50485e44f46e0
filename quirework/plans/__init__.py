"""End-to-end jobs that compose operators to turn an input into output tables."""
