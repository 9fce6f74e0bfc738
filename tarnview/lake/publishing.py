"""Compute the lookup changelog that is published with a commit's data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, when

from tarnview.changes import VERSION
from tarnview.functions.numbers import ceil_div
from tarnview.lake.commits import Commit
from tarnview.lake.snapshot import Snapshot
from tarnview.operators.changelog import compute_net_changes
from tarnview.operators.narrowing import prefilter_by_keys


def compute_pending_changelog(
    snapshot: Snapshot, commit: Commit, written_df: DataFrame | None, publish_now: bool
) -> DataFrame:
    """Compute the net changes at each pending publish version, up to ``commit.published``.

    Args:
        snapshot: The table state before the commit.
        written_df: The rows written by the commit, if any.
        publish_now: Whether to publish the commit's version separately from earlier versions.
    """
    spec = snapshot.spec
    last_published = snapshot.head.published
    version = col(VERSION)
    df = snapshot.stored(since=last_published)
    if written_df is not None:
        df = df.union(written_df)
    df = df.filter(version <= commit.published)
    df = prefilter_by_keys(
        df,
        spec.key,
        df.filter(version > last_published).select(*spec.key),
        row_count=snapshot.stored_count(last_published) + commit.row_count,
        wanted_count=sum(
            pending.row_count
            for pending in (*snapshot.commits_after(last_published), commit)
        ),
    )

    publish_version = ceil_div(version, spec.publish_every) * spec.publish_every
    if publish_now:
        publish_version = when(version == commit.version, version).otherwise(
            least(publish_version, lit(commit.version - 1))
        )
    rule = snapshot.rule(last_published, commit.delete_bytes)
    return compute_net_changes(
        df,
        rule,
        spec.values,
        when(version > last_published, publish_version).otherwise(last_published),
    ).filter(version > last_published)
