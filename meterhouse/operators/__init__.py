"""Generic DataFrame operators, independent of the taxi domain.

All operators tolerate key skew: rows are pre-aggregated before the shuffle, and order-dependent
work is split into blocks of bounded size.
"""
