"""Clean, validate and analyse international football records with PySpark.

Raw (Bronze) deliveries are transformed into typed Silver tables and analytical Gold tables, with a
data quality gate in between. The entry points are :func:`matchmart.plans.refresh.refresh` and
``python -m matchmart``.
"""
