"""Spark-native record linkage and nonprofit tagging for clinician extracts.

The library turns raw yearly directory extracts, a clinician roster and a
registry of tax-exempt organizations into per-person flags that say whether a
clinician was ever affiliated with a nonprofit organization.  Every step is a
``DataFrame -> DataFrame`` transformation built from Spark's own operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
