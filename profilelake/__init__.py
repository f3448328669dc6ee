"""Batch and streaming customer-profile analytics on Spark.

Raw profile exports (ZIP drops or extracted JSON lines) become a bronze table, deduplicated and
unit-repaired into silver, and published as gold business reports. Every step is a DataFrame
transformation, so Catalyst plans and distributes the work.
"""

from profilelake.schema import BRONZE_COLUMNS, PROFILE_FIELDS, PROFILE_SCHEMA

__all__ = ["BRONZE_COLUMNS", "PROFILE_FIELDS", "PROFILE_SCHEMA"]
