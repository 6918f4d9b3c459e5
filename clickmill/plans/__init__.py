"""End-to-end jobs that read files, run operators and store their results."""
