"""Tallyhouse: a finance lakehouse for an order ledger, built on PySpark."""

from tallyhouse.rules import RuleSettings
from tallyhouse.sources.extract import Source
from tallyhouse.sources.lakehouse import Lakehouse

__all__ = ["Lakehouse", "RuleSettings", "Source"]
