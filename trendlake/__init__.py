"""A data lake for trending-video charts: landing, cleaning, joining and reporting on Spark."""

__version__ = "0.1.0"
