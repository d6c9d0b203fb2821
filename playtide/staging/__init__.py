"""Staging layer: parse each raw source, cast its columns and deduplicate by natural key."""
