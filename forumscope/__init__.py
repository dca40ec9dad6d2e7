"""Spark analytics for question-and-answer forums."""

__version__ = "0.1.0"
