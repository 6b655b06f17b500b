"""Data ingestion: loading, sampling, validation and quality reports."""
