"""Batch jobs that combine plans and operators and commit the results to a target."""
