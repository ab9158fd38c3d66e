"""DataFrame -> DataFrame steps of the feed jobs."""
