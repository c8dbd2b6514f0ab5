"""Batch jobs that compose operators into stages, which write, validate and report on tables."""
