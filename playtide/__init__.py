"""Playtide: a PySpark warehouse of player activity, prices and reviews for PC games."""

from playtide.plans.warehouse import Warehouse

__all__ = ["Warehouse"]
