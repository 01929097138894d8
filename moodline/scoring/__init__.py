"""Batch scoring. Model calls dominate the cost, so each job sends only the posts that need scoring."""
