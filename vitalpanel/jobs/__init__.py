"""End-to-end batch jobs, from input files to stored tables. Each is safe to rerun if interrupted."""
