"""Spark jobs that decode, enrich, audit and model the streams of a fall-risk assessment service."""

__version__ = "0.1.0"
