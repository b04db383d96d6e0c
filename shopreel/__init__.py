"""shopreel: Spark-native bronze / silver / gold analytics for a merchandise shop with a cinema.

The library turns four message feeds (sales, cinema bookings, supplier deliveries and
reviews) plus reference tables into cleaned silver tables, a star schema with type-2
dimensions, data-quality reports and analytical marts. Every job is a DataFrame plan:
Spark's optimizer chooses the physical strategy, and Python only composes expressions.
"""

DEFAULT_AS_OF = "2025-07-03 00:00:00"
