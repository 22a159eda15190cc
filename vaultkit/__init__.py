"""vaultkit: a Spark-native change-capture warehouse.

It turns typed-as-text extracts and a change-data-capture log from an online
shop's user, order and logistics services into a Data Vault (hubs, links and
satellites with type-2 history), and builds purchase and delivery marts,
cohort retention reports and dashboard queries on top of it.

Every job is a DataFrame plan: Catalyst prunes, pushes down and plans the
shuffles; nothing is collected to the driver but small, bounded summaries.
"""

__version__ = "0.1.0"
