"""Exact nearest-neighbour search between two DataFrames. See ``index`` for the entry point."""

from vicinage.operators.neighbors.index import NeighborIndex
from vicinage.operators.neighbors.rules import Rule, between, bit_unset, different, same

__all__ = ["NeighborIndex", "Rule", "between", "bit_unset", "different", "same"]
