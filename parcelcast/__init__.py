"""parcelcast: Spark jobs for modelling the log error of home-value estimates.

Layers, from the bottom up: ``functions`` (column expressions), ``sources``
(tables, raw lines, files, saved models), ``operators`` (DataFrame operators and
ML stages), ``plans`` (the jobs) and ``streaming`` (continuous jobs). ``jobs``
lists every batch job by name and ``python -m parcelcast`` runs them.
"""

__version__ = "0.1.0"
