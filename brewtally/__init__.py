"""Store-activity analytics for a chain of campus cafes, built on PySpark.

Transforms raw feeds (orders, session bookings, shift forms, views, brochure requests and goals)
into clean tables, KPIs, audits and reports. Every job is a function of a Spark session and a
source folder, and every step inside a job is a plain DataFrame transformation.
"""

__version__ = "0.1.0"
