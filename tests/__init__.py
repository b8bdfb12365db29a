"""Tests and their synthetic study datasets."""
