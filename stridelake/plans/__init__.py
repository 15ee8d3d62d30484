"""Batch jobs that build, validate and maintain the zone tables."""
