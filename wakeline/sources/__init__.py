"""Readers and writers for raw files, stored tables, reports and scratch space."""
