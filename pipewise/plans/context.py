"""The tables of one folder plus the enriched segments derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pipewise.operators.enrich import enriched_segments
from pipewise.operators.features import with_history
from pipewise.operators.scope import Scope, scope_filter, scope_networks
from pipewise.session import stored
from pipewise.sources.tables import Inputs


class Workspace(Inputs):
    """Conformed inputs of ``root`` and the enriched table built from them."""

    def __init__(self, spark: SparkSession, root: str, scores: DataFrame | None = None):
        super().__init__(spark, root, scores)

    @cached_property
    def enriched(self) -> DataFrame:
        """Built once per job from checkpointed joins: reports read it in many branches."""
        return enriched_segments(self.segments, self.failures, self.subscribers, self.scores, checkpoint=True)

    @cached_property
    def histories(self) -> DataFrame:
        """What models read of each segment, with its failures per year; written once, since they read it many times."""
        columns = ["network_id", "segment_id", "install_year", "diameter_mm", "length_m", "material"]
        return stored(with_history(self.segments.select(*columns), self.failures))

    def scoped(self, scope: Scope = Scope()) -> DataFrame:
        return scope_filter(self.enriched, self.networks, scope)

    def groups(self, scope: Scope = Scope()) -> DataFrame:
        return scope_networks(self.networks, scope)
