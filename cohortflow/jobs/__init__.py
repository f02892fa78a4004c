"""End-to-end jobs, from input paths to output paths. Run them with ``python -m cohortflow``."""
