"""Generic DataFrame operators, independent of the shop's tables."""
