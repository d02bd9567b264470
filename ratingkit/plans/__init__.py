"""End-to-end jobs over a folder of review-site tables."""
