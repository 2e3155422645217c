"""Regional incidence analytics on Spark.

The library turns raw case feeds into one indicator: new cases over about two
weeks per 1,000 inhabitants, per location and day.  Four kinds of feed enter a
common long panel ``(location, date, incidence)`` at different points:

* daily new-case counts per municipality (running total, then a 14-row change),
* cumulative county reports joined to census populations,
* published two-week rates per country or province (rescaled).

Everything is expressed with DataFrame operations so that Catalyst plans the
scans, shuffles and windows; data stays long until a report is published.
"""

__version__ = "0.1.0"
