"""Batting and salary analytics for teams, players and schools.

Fact tables are always aggregated to a common grain before joining, which prevents join fan-out
and shuffles only partial aggregates. String comparisons are exact, and duplicate rows are counted.
Unless documented otherwise, rows with a null player, year or team are excluded.
"""
