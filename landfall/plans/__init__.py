"""End-to-end jobs and reports over the landing zone."""
