"""embudo: sales-opportunity analytics on Spark.

Turns raw CRM opportunity exports into a cleaned, currency-normalised and
labelled detail table, then computes revenue density, owner tiers, year over
year growth and dashboard answers, all as Spark DataFrame jobs.
"""

from embudo.config import DEFAULT, Settings

__all__ = ["DEFAULT", "Settings"]
