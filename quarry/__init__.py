"""quarry: a Spark-native retail data warehouse.

Raw CRM and ERP extracts are loaded into a typed bronze layer, cleaned into a
silver layer, and published as a star schema (two dimensions and a sales fact)
in a gold layer, with data-quality checks and reports on top.

Sub-packages:

- ``functions``: column-level cleansing rules (``Column -> Column``).
- ``operators``: reusable DataFrame operators (deduplication, validity
  ranges, gapless surrogate keys, joins, quality checks, profiles).
- ``sources``: readers for the raw tables and for raw CSV delivery lines.
- ``plans``: the warehouse itself: silver and gold builds, checks, reports,
  layer jobs and merges, each a composition of the operators.
- ``streaming``: Structured Streaming versions of the sales loads.
"""

__version__ = "0.1.0"
