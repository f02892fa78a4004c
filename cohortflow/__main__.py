"""CLI entry point. Run ``python -m cohortflow``, or submit this file to a cluster."""

from cohortflow.cli import main

if __name__ == "__main__":
    main()
