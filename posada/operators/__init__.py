"""Reusable DataFrame operators that Spark has no single call for."""

from posada.operators.graph import bipartite_components
from posada.operators.joins import array_members
from posada.operators.pairs import pairs_within_groups
from posada.operators.ranking import competition_rank
from posada.operators.quality import key_and_length_checks

__all__ = ["array_members", "bipartite_components", "competition_rank",
           "key_and_length_checks", "pairs_within_groups"]
