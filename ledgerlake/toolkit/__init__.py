"""Domain-independent Spark utilities: sessions, shared storage, and skew-safe joins and windows."""
