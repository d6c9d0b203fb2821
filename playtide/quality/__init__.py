"""Data tests, duplicate audits and fingerprints for comparing builds."""
