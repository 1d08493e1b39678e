"""Spark jobs that derive hiring data from a company roster and a crawl of company websites."""

__version__ = "0.1.0"
