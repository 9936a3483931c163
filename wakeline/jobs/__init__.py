"""Batch jobs that write persistent output: preprocessing, store maintenance and run reports."""
