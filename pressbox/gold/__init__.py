"""Gold-layer dimensions, facts and data marts for analysts.

The builders expect inputs with one row per key. ``star`` reads those inputs from silver. The single-table
jobs use the latest landed record per key instead, so seasons rejected by the quality gates still appear
in reports.
"""
