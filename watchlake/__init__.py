"""Video-engagement analytics on PySpark: ingestion, bronze/silver/gold layers and audience reports."""

__version__ = "0.1.0"
