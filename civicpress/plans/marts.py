"""Mart definitions and the publishers for map feeds and portal datasets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from civicpress.plans.waitlists.staging import WAITLIST_KEYS
from civicpress.session import run_concurrently
from civicpress.sinks.snapshots import check_column_types, check_keys, publish_snapshot
from civicpress.sinks.versions import Version
from civicpress.workspace import Workspace


@dataclass(frozen=True)
class Mart:
    """A materialized table published as a JSON ``map_feed``, a CSV ``portal_dataset``, or both.

    ``unique_on`` lists the columns of a composite unique key. These columns are nullable.
    """

    name: str
    map_feed: bool = False
    portal_dataset: bool = False
    primary_key: str | None = None
    unique_on: tuple[str, ...] = ()

    @classmethod
    def tagged(cls, name: str, *tags: str, primary_key: str | None = None) -> Mart:
        """Create a mart from its tags: ``feed``, ``portal``, both or neither."""
        if unknown := set(tags) - {"feed", "portal"}:
            raise ValueError(f"unknown tag: {', '.join(sorted(unknown))}")
        return cls(name, "feed" in tags, "portal" in tags, primary_key)


OPEN_RESTAURANTS = Mart("open_restaurants", map_feed=True)
SCHOOL_WAITLISTS = Mart(
    "school_waitlists", map_feed=True, portal_dataset=True, unique_on=WAITLIST_KEYS
)
CITY_JOBS = Mart("city_jobs", portal_dataset=True, primary_key="id")
DISCLOSURE_HOLDINGS = Mart(
    "disclosure_holdings", portal_dataset=True, primary_key="transaction_id"
)
MARTS = (OPEN_RESTAURANTS, SCHOOL_WAITLISTS, CITY_JOBS, DISCLOSURE_HOLDINGS)


class UnknownDataset(ValueError):
    """Raised when a requested name is not a portal dataset."""


def check_mart_keys(workspace: Workspace, marts: Sequence[Mart]) -> None:
    """Raise ``KeyConstraintError`` if a stored mart violates its primary or unique key."""
    for mart in marts:
        check_keys(workspace.mart(mart.name).read(), mart.primary_key, mart.unique_on)


def export_feeds(
    workspace: Workspace,
    marts: Sequence[Mart] = MARTS,
    public: Workspace | None = None,
    single_file: bool = False,
    enforce_keys: bool = False,
) -> dict[str, Version]:
    """Export every map feed from its stored mart, writing a copy to ``public`` if given.

    With ``enforce_keys``, a key violation raises before anything is written.
    """
    feeds = [mart for mart in marts if mart.map_feed]
    if enforce_keys:
        check_mart_keys(workspace, feeds)

    def export(name: str) -> Version:
        df = workspace.mart(name).read()
        version = workspace.feed(name).replace(df, single_file=single_file)
        if public is not None:
            public.feed(name).replace(df, single_file=single_file)
        return version

    names = [mart.name for mart in feeds]
    versions = run_concurrently(
        workspace.spark, *[partial(export, name) for name in names]
    )
    return dict(zip(names, versions))


def publish_datasets(
    workspace: Workspace,
    names: Sequence[str] = (),
    marts: Sequence[Mart] = MARTS,
    enforce_keys: bool = False,
) -> dict[str, Version]:
    """Create or refresh the named portal datasets (all by default) from their stored marts.

    An unknown name or a changed column type raises before anything is published. So does a key
    violation with ``enforce_keys``, which is off by default because the sources have duplicate ids.
    """
    portal_marts = {mart.name: mart for mart in marts if mart.portal_dataset}
    unknown = sorted(set(names) - set(portal_marts))
    if unknown:
        raise UnknownDataset(f"not a portal dataset: {', '.join(unknown)}")
    tables = {name: workspace.mart(name).read() for name in names or portal_marts}
    for name, df in tables.items():
        check_column_types(df, workspace.dataset(name).latest())
    if enforce_keys:
        check_mart_keys(workspace, [portal_marts[name] for name in tables])

    def publish(name: str) -> Version:
        dataset = workspace.dataset(name)
        key = portal_marts[name].primary_key
        return publish_snapshot(tables[name], dataset, key, enforce_key=False)

    versions = run_concurrently(
        workspace.spark, *[partial(publish, name) for name in tables]
    )
    return dict(zip(tables, versions))
