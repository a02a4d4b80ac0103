"""Stage builds, the end-to-end run, and one job per query."""
