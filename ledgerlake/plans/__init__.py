"""ETL jobs: loads, model builds, validation and monitoring."""
