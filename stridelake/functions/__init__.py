"""Shared column expressions for the domain rules on consent, keys, time and measurements."""
