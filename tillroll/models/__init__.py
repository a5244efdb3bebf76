"""Buyer and demand models, trained with Spark MLlib on features aggregated in Spark."""
