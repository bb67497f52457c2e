"""Spark jobs for review analytics, web search, link analysis and linear models."""
