"""Spark jobs that build usage and quality tables from the logger readings and field forms of stove-use studies."""

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.session import get_spark

__all__ = ["DEFAULT_CONFIG", "StudyConfig", "get_spark"]
