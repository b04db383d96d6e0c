"""Models over the marts, trained and applied with Spark ML (distributed estimators)."""
