"""Collectors that validate, land and log stored responses from external sources.

Each collector has two parts. A transformation turns responses into *outcomes*, one row per run and
game with ``status``, ``http_status``, ``error_message``, ``rows_affected`` and the payload. A bad
response is recorded as a status instead of raising, so it does not affect other rows. An
``ingest_*`` job then materializes the outcomes, lands the successful ones and logs them all.
"""
