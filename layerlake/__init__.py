"""PySpark jobs that build bronze, silver and gold data lake layers from a paginated brewery directory."""

__version__ = "0.1.0"
