"""Load developer-survey exports into a star schema with Spark for auditing, reporting and modeling."""

__version__ = "0.1.0"
