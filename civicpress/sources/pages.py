"""Completeness checks and record extraction for paginated API responses.

Each page is a row with its fetch key columns, its position and its ``body``. Pages can be missing,
truncated or duplicated, so a fetch is complete only if following the API's pagination rule from
the first page reaches a final page.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from civicpress.operators.documents import parse_json
from civicpress.sinks.snapshots import Snapshot
from civicpress.sinks.versions import Version
from civicpress.storage import checkpointed

# Positions per segment. With 32-bit positions, a fetch has at most 131,072 segments.
SEGMENT_LENGTH = 2**14


@dataclass(frozen=True)
class PaginationSpec:
    """The pagination scheme of an API.

    ``is_readable`` and ``next_position`` are SQL expressions over ``page`` (the parsed body),
    ``position`` and ``size``.
    """

    position_column: str
    first_position: int
    records_key: str
    envelope: str
    is_readable: str
    next_position: str


OFFSET_PAGINATION = PaginationSpec(
    position_column="page_offset",
    first_position=0,
    records_key="content",
    envelope="totalFound: double",
    is_readable="page IS NOT NULL",
    next_position="if(size > 0 AND position + size < page.totalFound, position + size, NULL)",
)
PAGE_NUMBER_PAGINATION = PaginationSpec(
    position_column="page_no",
    first_position=1,
    records_key="items",
    envelope="hasNextPage: boolean",
    is_readable="page.items IS NOT NULL",
    next_position="if(page.hasNextPage, position + 1, NULL)",
)


def _with_parsed_page(
    pages_df: DataFrame, pagination: PaginationSpec, record_ddl: str
) -> DataFrame:
    page_schema = f"struct<{pagination.envelope}, {pagination.records_key}: array<struct<{record_ddl}>>>"
    return parse_json(pages_df, "body", page_schema, "page")


def with_page_metadata(
    pages_df: DataFrame, pagination: PaginationSpec, record_ddl: str = ""
) -> DataFrame:
    """Add each page's ``records``, ``position``, ``size``, ``is_readable`` and ``next_position``.

    ``record_ddl`` defines the record fields to parse; by default records are only counted.
    ``next_position`` is null on a final page.
    """
    return (
        _with_parsed_page(pages_df, pagination, record_ddl)
        .selectExpr(
            "*",
            f"page.{pagination.records_key} AS records",
            f"bigint({pagination.position_column}) AS position",
            f"coalesce(array_size(page.{pagination.records_key}), 0) AS size",
        )
        .selectExpr(
            "* EXCEPT (page)",
            f"{pagination.is_readable} AS is_readable",
            f"{pagination.next_position} AS next_position",
        )
    )


def find_malformed_pages(pages_df: DataFrame, pagination: PaginationSpec) -> DataFrame:
    """Return pages whose body is not a valid API response, such as truncated or error pages."""
    return (
        with_page_metadata(pages_df, pagination)
        .filter("NOT is_readable")
        .select(*pages_df.columns)
    )


def explode_pages(
    pages_df: DataFrame, pagination: PaginationSpec, record_ddl: str
) -> DataFrame:
    """Explode readable pages into one row per record, keeping all page columns except ``body``.

    ``record_ddl`` defines the record fields to parse.
    """
    metadata_columns = [name for name in pages_df.columns if name != "body"]
    records = inline(f"page.{pagination.records_key}")
    return _with_parsed_page(pages_df, pagination, record_ddl).select(
        *metadata_columns, records
    )


def explode_offset_pages(pages_df: DataFrame, record_ddl: str) -> DataFrame:
    """Extract records from ``{totalFound, content}`` pages, including incomplete fetches."""
    return explode_pages(pages_df, OFFSET_PAGINATION, record_ddl)


def explode_numbered_pages(pages_df: DataFrame, record_ddl: str) -> DataFrame:
    """Extract records from ``{hasNextPage, items}`` pages, including incomplete fetches."""
    return explode_pages(pages_df, PAGE_NUMBER_PAGINATION, record_ddl)


def _traversal_expr(steps: str, start: str) -> str:
    """Build a SQL expression that traverses ``steps``, sorted by position, from ``start``.

    The result is itself a step, spanning from ``start`` to where the traversal stopped. All steps
    up to its ``last`` position were visited, except those listed in ``skipped``.
    """
    return f"""aggregate(
        {steps},
        cast(struct({start}, {start}, 0, 0, NULL, array()) AS struct<
            position: bigint, next_position: bigint, pages: bigint, size: bigint,
            last: bigint, skipped: array<bigint>>),
        (walk, step) -> CASE
            WHEN step.position = walk.next_position THEN struct(
                walk.position, step.next_position, walk.pages + step.pages AS pages,
                walk.size + step.size AS size, step.position AS last, walk.skipped)
            WHEN step.position < walk.next_position THEN struct(
                walk.position, walk.next_position, walk.pages, walk.size, walk.last,
                array_append(walk.skipped, step.position) AS skipped)
            ELSE walk END)"""


def _is_visited_expr(position: str, traversal: str) -> str:
    return f"{position} <= {traversal}.last AND NOT array_contains({traversal}.skipped, {position})"


def traverse_pages(
    parsed_df: DataFrame,
    fetch_keys: Sequence[str],
    pagination: PaginationSpec,
    segment_length: int = SEGMENT_LENGTH,
) -> DataFrame:
    """Follow the pagination rule through each fetch in the output of ``with_page_metadata``.

    Returns one row per fetch with ``is_complete``, ``pages_landed``, ``pages_visited``, ``records``
    (the record count of visited pages) and the ``route`` used by ``filter_visited_pages``.

    A fetch can be very large, so its pages are never collected into a single group. Positions are
    bucketed into segments (``stretch``), each segment is traversed from all of its entry points,
    and a second pass chains those partial traversals (``legs``) together.
    """
    segment_expr = f"floor({{}} / {segment_length}d)".format
    start = f"{pagination.first_position}L"
    segment_entries_df = parsed_df.selectExpr(
        *fetch_keys,
        f"""inline(array(
            struct({segment_expr("position")} AS stretch,
                   if(position = {start}, position, NULL) AS entrance,
                   struct(position, next_position, 1L AS pages, size, is_readable) AS step),
            struct(nullif({segment_expr("next_position")}, {segment_expr("position")}) AS stretch,
                   next_position AS entrance,
                   NULL AS step)))""",
    ).filter("stretch IS NOT NULL")
    segments_df = segment_entries_df.groupBy(*fetch_keys, "stretch").agg(
        collect_set("entrance").alias("entrances"),
        sort_array(collect_set("step")).alias("steps"),
    )
    segment_traversal = _traversal_expr(
        "filter(steps, step -> step.is_readable)", "entrance"
    )
    fetches_df = (
        segments_df.selectExpr(
            *fetch_keys,
            "size(steps) AS landed",
            f"transform(entrances, entrance -> {segment_traversal}) AS legs",
        )
        .groupBy(*fetch_keys)
        .agg(
            F.sum("landed").alias("pages_landed"),
            sort_array(flatten(collect_list("legs"))).alias("legs"),
        )
    )
    return fetches_df.selectExpr(
        "*", f"{_traversal_expr('legs', start)} AS journey"
    ).selectExpr(
        *fetch_keys,
        "journey.next_position IS NULL AS is_complete",
        "pages_landed",
        "journey.pages AS pages_visited",
        "journey.size AS records",
        f"filter(legs, leg -> {_is_visited_expr('leg.position', 'journey')}) AS route",
    )


def filter_visited_pages(
    pages_df: DataFrame,
    fetches_df: DataFrame,
    fetch_keys: Sequence[str],
    pagination: PaginationSpec,
    segment_length: int = SEGMENT_LENGTH,
) -> DataFrame:
    """Return the pages on the ``route`` of each fetch in ``fetches_df``, including duplicates."""
    position_column = pagination.position_column
    traversals_df = fetches_df.selectExpr(
        *fetch_keys, "explode(route) AS leg"
    ).selectExpr("*", f"floor(leg.position / {segment_length}d) AS stretch")
    return (
        pages_df.selectExpr(
            "*", f"floor({position_column} / {segment_length}d) AS stretch"
        )
        .join(traversals_df, [*fetch_keys, "stretch"])
        .filter(_is_visited_expr(position_column, "leg"))
        .select(*pages_df.columns)
    )


def split_at_latest_fetch(pages_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pages into those fetched before the latest ``fetched_at`` and those fetched at it."""
    is_latest = col("fetched_at") == pages_df.agg(F.max("fetched_at")).scalar()
    return pages_df.filter(~is_latest), pages_df.filter(is_latest)


def latest_complete(fetches_df: DataFrame, source_column: str) -> DataFrame:
    """Return the latest complete fetch for each source from the output of ``traverse_pages``."""
    latest_fetch = max_by(struct(*fetches_df.columns), "fetched_at").alias("fetch")
    return (
        fetches_df.filter("is_complete")
        .groupBy(source_column)
        .agg(latest_fetch)
        .select("fetch.*")
    )


@dataclass(frozen=True)
class PaginatedFetches:
    """Landed API pages, grouped into fetches keyed by ``source_column`` and ``fetched_at``.

    Rows with the same fetch key and position must be exact duplicates. Jobs that need records from
    most fetches should pass the record DDL as ``stored_columns`` so each page is parsed only once.
    Otherwise the audit only counts records, and the selected pages are parsed on demand.
    """

    pages: DataFrame
    source_column: str
    paging: PaginationSpec
    stretch_length: int = SEGMENT_LENGTH
    stored_columns: str = ""

    @property
    def _fetch(self) -> list[str]:
        return [self.source_column, "fetched_at"]

    @cached_property
    def _measured(self) -> DataFrame:
        """Checkpointed pages without ``body``, with a unique ``copy`` ID to distinguish duplicates."""
        parsed_df = with_page_metadata(self.pages, self.paging, self.stored_columns)
        columns_to_drop = ["body"] if self.stored_columns else ["body", "records"]
        numbered_df = parsed_df.withColumn("copy", monotonically_increasing_id())
        return checkpointed(numbered_df.drop(*columns_to_drop))

    def audit(self) -> DataFrame:
        """Return one row of completeness metrics per fetch, as described in ``traverse_pages``."""
        parsed_df = with_page_metadata(self.pages, self.paging)
        return traverse_pages(
            parsed_df, self._fetch, self.paging, self.stretch_length
        ).drop("route")

    @cached_property
    def followed(self) -> DataFrame:
        """The audit including ``route``, built from one scan of the pages that later calls reuse."""
        return traverse_pages(
            self._measured, self._fetch, self.paging, self.stretch_length
        )

    def complete(self) -> DataFrame:
        return self.followed.filter("is_complete")

    def latest_complete(self) -> DataFrame:
        return latest_complete(self.followed, self.source_column)

    def records(self, fetches_df: DataFrame, record_ddl: str) -> DataFrame:
        """Return the records on the visited pages of ``fetches_df``, a subset of ``followed``.

        A record that appears on two pages is returned twice. Pages that landed more than once are
        deduplicated, which shuffles the bodies of only those pages.
        """
        page_keys = [*self._fetch, self.paging.position_column]
        page_counts_df = self._measured.groupBy(*page_keys).agg(
            F.min("copy").alias("copy"), count("*").alias("landings")
        )
        visited_df = checkpointed(
            filter_visited_pages(
                page_counts_df,
                fetches_df,
                self._fetch,
                self.paging,
                self.stretch_length,
            )
        )
        if record_ddl == self.stored_columns:
            first_copies_df = self._measured.join(visited_df, "copy", "left_semi")
            return first_copies_df.select(*self._fetch, inline("records"))
        unique_df = self.pages.join(
            visited_df.filter("landings = 1"), page_keys, "left_semi"
        )
        duplicates_df = self.pages.join(
            visited_df.filter("landings > 1"), page_keys, "left_semi"
        )
        deduplicated_df = unique_df.union(duplicates_df.distinct())
        return explode_pages(
            deduplicated_df.select(*self._fetch, "body"), self.paging, record_ddl
        )

    def land(self, records_df: DataFrame, snapshot: Snapshot) -> Version:
        """Overwrite each source's rows with ``records_df``, the records of ``latest_complete``.

        Sources with no complete fetch in these pages keep their rows from the previous snapshot.
        """
        previous_version = snapshot.latest()
        if (
            previous_version is not None
            and self.source_column in previous_version.schema.names
        ):
            existing_df = snapshot.read(records_df.schema)
            retained_df = existing_df.join(
                self.complete(), self.source_column, "left_anti"
            )
            records_df = records_df.unionByName(retained_df)
        return snapshot.replace(records_df)
