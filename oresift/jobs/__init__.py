"""End-to-end jobs that read input files and write output files."""
