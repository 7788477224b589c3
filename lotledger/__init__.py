"""Billing, occupancy boards, audits and reports for a chain of car parks, on Apache Spark."""

from lotledger.domain import Tariff
from lotledger.operators.ledger import Ledger
from lotledger.operators.slots import SlotHistory
from lotledger.sources.tables import read_table

__all__ = ["Ledger", "SlotHistory", "Tariff", "read_table"]
