"""Generic DataFrame operators: de-duplication, profiles, versioning, upserts, ranking."""
