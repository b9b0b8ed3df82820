"""Composed jobs: the model chain over a folder of raw tables, and one job per report."""
