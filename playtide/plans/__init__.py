"""Table lineage and the ``Warehouse`` that resolves tables by name."""
