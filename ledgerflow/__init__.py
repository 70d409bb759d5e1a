"""Spark-native loading of delimited banking extracts into a keyed detail layer, with reports.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (catalog, extract files, warehouse storage), ``plans``
(load plans, loader, reports) and ``streaming`` (arrival-driven jobs).
"""
