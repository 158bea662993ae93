"""DataFrame transformations, each processing all athletes and years in a single query plan.

Argument naming conventions:

* ``log``: raw rows of the stored log.
* ``sessions``: dated rows with calendar fields, produced by :mod:`paceline.operators.cleaning`.
* ``fetched``: sessions listed by the tracking service, see :mod:`paceline.operators.fetches`.
* ``imports``: records from exports and CSV logs, with fields still as strings.
"""
