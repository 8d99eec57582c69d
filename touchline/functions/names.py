"""Team-name standardization shared by every job that reads result files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge characters removed from team names: space, tab and newline.
EDGE_WHITESPACE = " \t\n"


def normalize_team(name: Column) -> Column:
    """Spell out every 'Utd' as 'United' (case-sensitive), then strip edge white space.

    Nothing else changes: letter case, inner spaces and Unicode form stay
    significant, so such variants remain separate teams.
    """
    return F.btrim(F.replace(name, F.lit("Utd"), F.lit("United")), F.lit(EDGE_WHITESPACE))


def edge_trimmed(name: Column) -> Column:
    """The name without edge white space, used to test for empty names."""
    return F.btrim(name, F.lit(EDGE_WHITESPACE))
