"""Batch jobs that run the operators and write the results to the given destinations."""
