"""Composed jobs: each reads the archive tables under a root folder and returns a DataFrame."""
