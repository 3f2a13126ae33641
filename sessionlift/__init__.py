"""Web-session feature engineering and visitor revenue prediction on Spark."""

__version__ = "0.1.0"
