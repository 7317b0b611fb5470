"""Spark jobs for a data lake of property-registry records, their PDFs and their OCR outputs."""

__version__ = "0.1.0"
