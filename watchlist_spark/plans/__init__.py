"""End-to-end jobs that chain operators, write to the given paths and report their results."""
