"""dealflow: CRM sales analytics on Spark.

Raw CRM exports (opportunities, accounts, products, sales teams, a change feed and
contract terms) are landed as all-text tables, cleaned and typed into staging
tables, joined into one opportunity fact table and summarised into revenue,
win-rate, deal-speed and rep-ranking reports. Every step is a DataFrame
transformation that Catalyst plans and executors run; nothing is pulled whole
through the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
