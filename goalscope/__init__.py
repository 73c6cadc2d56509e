"""goalscope: goal-hierarchy health analytics on Spark DataFrames.

Export snapshots of organisational goals are typed, audited against
completeness rules, joined to a team roster and reported on by team, person
and run.  Goal trees are walked level by level with joins, company
objectives are matched to goals by text, and follow-up messages are built as
tables.  Every operator takes and returns DataFrames.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
