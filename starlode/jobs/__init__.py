"""Batch jobs that read their inputs, run the operators and publish the results."""
