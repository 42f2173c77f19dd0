"""Basketball box-score ingestion, form tracking and reporting on Apache Spark."""

__version__ = "0.1.0"
