"""Batch jobs that compose the operators to keep an environment's tables up to date."""
