"""Structured Streaming jobs that generate, score, archive and aggregate posts, and monitor live sentiment.

Every `start_...` function takes an `interval`. With a trigger interval such as "10 seconds", its queries run
until stopped; with None, they process the available data and terminate. In both cases, restarting with the
same directory resumes from its checkpoint.
"""
