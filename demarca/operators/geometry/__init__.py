"""Exact planar geometry on boundary features.

``rings`` decomposes geometries, ``tiles`` partitions the parts into rows of bounded size, and
``sweep`` compares the segments within each tile. The results are returned as plain rows, which the
other modules process with joins and aggregations.
"""
