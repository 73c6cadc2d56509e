"""The shared first steps of every job: read the tables, pick the newest run, join the roster."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from goalscope.operators import audit, roster as roster_ops, snapshots
from goalscope.session import materialize
from goalscope.sources import tables


@dataclass
class GoalInputs:
    """Lazily built inputs over one data folder.

    Only scalars reach the Spark driver: the newest run stamp is computed
    once and then used as a literal filter.
    """

    spark: SparkSession
    data_dir: str
    _stamp: str | None = field(default=None, init=False)
    _stamp_known: bool = field(default=False, init=False)
    _goals: DataFrame | None = field(default=None, init=False)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @property
    def raw(self) -> DataFrame:
        return self.table(tables.SNAPSHOTS)

    @property
    def roster(self) -> DataFrame:
        return self.table(tables.ROSTER)

    @property
    def stamp(self) -> str | None:
        if not self._stamp_known:
            self._stamp = snapshots.newest_stamp(self.raw)
            self._stamp_known = True
        return self._stamp

    @property
    def latest(self) -> DataFrame:
        return snapshots.latest_snapshot(self.raw, self.stamp)

    @property
    def goals(self) -> DataFrame:
        """Latest goals for tree operators, one row per trimmed key, written once for all of a job's steps."""
        if self._goals is None:
            self._goals = materialize(snapshots.dedupe_goals(self.latest.select("goal_key", "parent_goal", "name", "owner")))
        return self._goals

    def team_rows(self) -> DataFrame:
        """Latest goals joined to roster entries by name, ignoring case and padding."""
        return roster_ops.team_goals(self.latest, self.roster)

    def team_audited(self, loose: bool = False) -> DataFrame:
        """Team goals with the six rule flags (``loose`` also treats spreadsheet tokens as missing)."""
        return audit.with_rule_flags(self.team_rows(), loose=loose)

    def history_team_audited(self, runs: list[str] | None = None) -> DataFrame:
        """Every run's valid rows joined to the current roster, with rule flags."""
        raw = self.raw
        if runs is not None:
            raw = raw.where(raw["created_at"].isin(runs))
        valid = snapshots.drop_invalid_keys(raw)
        return audit.with_rule_flags(roster_ops.team_goals(valid, self.roster))

    def member_rows(self) -> DataFrame:
        return roster_ops.member_goals(self.latest, self.roster)
