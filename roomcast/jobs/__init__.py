"""Batch jobs that apply operators to their inputs and write the results to a warehouse."""
