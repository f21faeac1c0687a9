"""Studies and dashboards, with one package per domain.

The packages share the same module layout:

* ``prepare`` and ``reports`` contain DataFrame transformations;
* ``queries`` runs a single report on a directory of input tables;
* ``jobs`` runs a full study and publishes its tables;
* ``duckdb_sql`` contains the reference SQL that the tests compare results against.
"""
