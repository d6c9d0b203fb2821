"""The star schema: the game dimension and eight fact tables."""
