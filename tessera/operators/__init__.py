"""DataFrame-to-DataFrame steps of the jobs."""
