"""Column-level building blocks (no DataFrame plumbing)."""
