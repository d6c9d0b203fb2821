"""Data I/O: explicit schemas, the landing zone and stored tables."""
