"""DataFrame transformations used to build the jobs.

The report's business logic is in ``delivery``, ``tags``, ``touches``, ``leads``, ``enrollments``,
``conversions``, ``funnel`` and ``report``. The other modules are domain-independent: they provide
filters, joins, rankings and comparisons that tolerate key skew.

Transformations that group or join accept ``by``: additional key columns, such as a backfill
window, that keep reports separate when a single plan computes several of them.
"""
