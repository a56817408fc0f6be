"""Many-to-many joins on a heavily skewed join key.

*Members* link to *targets* through a join key, the *hub*: prospects link to ad keys through
contacts, and leads link to ad groups through ad keys. A placeholder phone may match a third of
all prospects and a third of all ads, so a plain join would produce quadratic output in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    inline,
    sort_array,
    struct,
)

from leadtrail.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_join,
    union_all,
)
from leadtrail.scratch import materialize

# Targets per salt bucket. A hub with more targets than this is wide (skewed) and gets salted.
WIDE_HUB_TARGETS = 32


@dataclass(frozen=True)
class ReachIndex:
    """A hub-to-target index, with one row of ``links`` per ``by``, ``hub`` and ``target``.

    ``links`` is read several times.
    """

    links: DataFrame
    hub: str
    target: Sequence[str]
    by: Sequence[str] = ()

    @cached_property
    def wide_hubs(self) -> DataFrame | None:
        """The wide hubs and their salt bucket counts (``_slices``), or None if there are none."""
        num_salts = (
            ceil(count(self.hub) / WIDE_HUB_TARGETS).cast("int").alias("_slices")
        )
        wide_df = materialize(
            self.links.groupBy(*self._key).agg(num_salts).where("_slices > 1")
        )
        return None if wide_df.isEmpty() else broadcast_if_small(wide_df)

    def join(self, members: DataFrame) -> DataFrame:
        """Join ``members`` to ``links`` on the hub, salting any wide hubs."""
        if self.wide_hubs is None:
            return lookup_join(members, self.links, self._key)
        members = self._with_slices(members)
        return self._join_narrow(members).unionByName(self._join_wide(members))

    def totals(
        self, members: DataFrame, member_col: str, measures: Sequence[str]
    ) -> DataFrame:
        """Sum ``measures`` over the distinct members linked to each target.

        ``members`` has one row per member and hub, with the member's measures repeated on each.
        Members with the same set of wide hubs are pre-aggregated and joined as one group. To avoid
        double counting, a match through another hub is dropped if that group covers the target.
        """
        members = members.select(*self.by, member_col, self.hub, *measures)
        if self.wide_hubs is None:
            matches = self.join(members).drop(self.hub).distinct()
        else:
            matches = self._pairs_and_crowds(
                self._with_slices(members), member_col, measures
            )
        return _sum_by_key(matches, [*self.by, *self.target], measures)

    @property
    def _key(self) -> list[str]:
        return [*self.by, self.hub]

    def _with_slices(self, members: DataFrame) -> DataFrame:
        """Add each hub's ``_slices`` (null unless it is wide) and materialize the result."""
        return materialize(lookup_join(members, self.wide_hubs, self._key, "left"))

    def _join_narrow(self, members: DataFrame) -> DataFrame:
        return lookup_join(
            members.where("_slices IS NULL").drop("_slices"), self.links, self._key
        )

    def _join_wide(self, members: DataFrame) -> DataFrame:
        wide_links = lookup_join(self.links, self.wide_hubs, self._key)
        pairs = salted_join(
            members, wide_links, [*self._key, "_slices"], col("_slices")
        )
        return pairs.drop("_slices")

    def _pairs_and_crowds(
        self, members: DataFrame, member_col: str, measures: Sequence[str]
    ) -> DataFrame:
        """Union pre-aggregated group matches with the member matches they do not cover."""
        member_groups = materialize(
            members.where("_slices IS NOT NULL")
            .groupBy(*self.by, member_col, *measures)
            .agg(sort_array(collect_set(struct(self.hub, "_slices"))).alias("_crowd"))
        )
        group_totals = _sum_by_key(
            member_groups, [*self.by, "_crowd"], measures
        ).select("*", inline("_crowd"))
        group_matches = self._join_wide(group_totals).drop(self.hub).distinct()
        member_matches = self._join_narrow(members).drop(self.hub).distinct()
        candidates = lookup_join(
            member_matches,
            member_groups.drop(*measures),
            [*self.by, member_col],
            "left",
        )
        # Wrap the target columns in a struct to make the join null-safe.
        target_struct = struct(*self.target)
        uncovered_matches = lookup_join(
            candidates.withColumn("_target", target_struct),
            group_matches.withColumn("_target", target_struct),
            [*self.by, "_crowd", "_target"],
            "left_anti",
        )
        return union_all([uncovered_matches, group_matches])


def _sum_by_key(
    df: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return df.groupBy(*key).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
