"""Spark MLlib models that impute missing values in the log and profile or forecast athletes.

Every model trains only on rows before a cutoff date, so later rows form a leakage-free test set.
"""
