"""Spark MLlib models for temperature traces."""
