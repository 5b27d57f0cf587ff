"""Generic DataFrame operators that are independent of the ledger schema."""
