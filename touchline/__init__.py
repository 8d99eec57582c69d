"""touchline: multi-league football match analytics on Spark.

The package cleans landed season files, replays Elo ratings per league, derives
rolling team form from past matches only, trains Spark ML forests for the
result, goals, both-teams-to-score and corners markets, and prices whole
tables of open fixtures against bookmaker quotes with fractional Kelly stakes.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function, so jobs compose with ``DataFrame.transform`` and stay inside one
lazy Spark plan.
"""

__version__ = "0.1.0"
