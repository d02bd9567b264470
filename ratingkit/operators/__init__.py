"""DataFrame-to-DataFrame operators of the rating engine."""
