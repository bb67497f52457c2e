"""Restartable batch jobs that take paths, run operators and publish the results."""
