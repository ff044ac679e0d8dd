"""tillroll: a Spark-native retail warehouse loader.

The library lands daily extracts of an online shop in dated zones, cleans and
deduplicates them, models them as a star schema with content-hash keys and a
calendar dimension, checks them against declarative data-quality rules and
upserts the result into a published warehouse. Every step is a DataFrame
transformation planned by Catalyst; only rule reports and row counts reach the
Spark driver.
"""

__version__ = "0.1.0"
