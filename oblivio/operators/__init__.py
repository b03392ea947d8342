"""DataFrame-to-DataFrame steps; none of them collects rows or changes session settings."""
