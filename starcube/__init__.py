"""starcube: a PySpark library that loads a dimensional sales warehouse and answers cube questions.

The library turns raw extracts of an operational sales system (order headers and lines, products,
list price history, currency rates, sales people, employees, addresses, territories and geography)
into nine dimension tables and three fact tables, checks them, publishes them as a whole, and
answers cube-style questions over them: hierarchy rollups, slicing, drill-across, shares of total
and ratios.

Subpackages:

- ``sources``: declared schemas of the extracts, schema-checked reads, staging (current orders,
  distinct lines) and the source integrity report.
- ``functions``: column expressions: label decoding, dates, money rounding, captions.
- ``operators``: reusable DataFrame operators: as-of join, size-checked broadcast, lookups,
  integrity checks, rollups with levels, shares of total and drill-across.
- ``plans``: the sales warehouse itself: table model, dimension and fact builders, default members,
  the reload/publish lifecycle, cube summaries and the business questions.
- ``streaming``: continuous and batch-incremental maintenance of the orders fact.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
