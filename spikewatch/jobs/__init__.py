"""End-to-end jobs run by the CLI, which read input directories and write output directories."""
