"""The quality control job that produces all of a study's standard outputs."""
