"""Consent-aware landing, trusted and curated zones for exercise sensor data, built on Spark."""
