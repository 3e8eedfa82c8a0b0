"""Compare queries that cannot be expressed in SQL with brute-force Python implementations."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import duckdb
import pyarrow as pa

from civicpress.functions import sql
from civicpress.plans.disclosures import queries as disclosures
from civicpress.plans.disclosures.sql import CURRENT_HOLDINGS
from civicpress.plans.landing import queries as landing
from civicpress.plans.restaurants import queries as restaurants
from civicpress.plans.restaurants.sql import (
    EXACT_ROLLING_SITES,
    FIRST_INSPECTIONS,
    STAGE_BUSINESSES,
)
from civicpress.plans.waitlists import queries as waitlists
from civicpress.plans.waitlists.sql import STAGE_SCHOOLS, STAGE_WAITLIST
from tests import brute_force
from tests.brute_force import edit_distance
from tests.support import assert_high_recall, assert_same_rows, fetch_sql_rows


def get_name_address_keys(
    data_dir: str, source: str, name_col: str, address_col: str
) -> set[tuple[str, str]]:
    keys_sql = (
        f"SELECT {sql.name_key(name_col)}, {sql.address_key(address_col)} FROM {source}"
    )
    return {site for site in fetch_sql_rows(keys_sql, data_dir) if all(site)}


def get_current_holdings(data_dir: str, columns: str) -> list[tuple]:
    return fetch_sql_rows(f"SELECT {columns} FROM ({CURRENT_HOLDINGS})", data_dir)


def read_landed_csv_files(data_dir: str, source: str) -> dict[int, list | None]:
    files_sql = f"SELECT file_id, body FROM landed_files WHERE source_name = '{source}'"
    return {
        file_id: brute_force.parse_csv_records(body)
        for file_id, body in fetch_sql_rows(files_sql, data_dir)
    }


def facility_files(data_dir: str) -> list[list[list]]:
    return [
        records
        for records in read_landed_csv_files(data_dir, "facilities").values()
        if records
        and all(len(cells) == len(set(records[0]) - {None}) for cells in records)
    ]


def test_fuzzy_link_inspections(spark, any_data_dir):
    sites = get_name_address_keys(
        any_data_dir, f"({STAGE_BUSINESSES})", "dba_name", "full_business_address"
    )
    first_inspections = fetch_sql_rows(FIRST_INSPECTIONS, any_data_dir)
    expected = []
    for name, address in sites - {row[:2] for row in first_inspections}:
        address_matches = [
            (dba, day)
            for dba, dba_address, day in first_inspections
            if dba and dba_address == address
        ]
        candidates = [
            (edit_distance(name, dba), day, dba) for dba, day in address_matches
        ]
        if candidates and min(candidates)[0] <= 2:
            distance, day, dba = min(candidates)
            expected.append((name, address, dba, distance, day))
    assert_same_rows(restaurants.fuzzy_link_inspections(spark, any_data_dir), expected)


def test_site_identity_clusters(spark, any_data_dir):
    sites = get_name_address_keys(
        any_data_dir, "business_registry", "dba_name", "full_business_address"
    )
    sites |= get_name_address_keys(
        any_data_dir, "food_inspections", "dba", "street_address_clean"
    )

    def is_fuzzy_match(a: tuple[str, str], b: tuple[str, str]) -> bool:
        if a[1] == b[1]:
            return edit_distance(a[0], b[0]) <= 2
        same_name_and_street_number = (
            a[0] == b[0] and a[1].split(" ")[0] == b[1].split(" ")[0]
        )
        return same_name_and_street_number and edit_distance(a[1], b[1]) <= 2

    edges = [pair for pair in combinations(sites, 2) if is_fuzzy_match(*pair)]
    clusters = brute_force.find_connected_components(sites, edges)
    expected = [
        (*site, *min(cluster), len(cluster)) for cluster in clusters for site in cluster
    ]
    assert_same_rows(restaurants.site_identity_clusters(spark, any_data_dir), expected)


def test_new_dining_districts(spark, any_data_dir):
    coordinates_sql = f"SELECT lat, lng FROM ({STAGE_BUSINESSES}) WHERE abs(lat) <= 90 AND abs(lng) <= 180"
    clusters = brute_force.find_density_clusters(
        set(fetch_sql_rows(coordinates_sql, any_data_dir)), 100, 5
    )
    expected = [
        (lat, lng, role, *(label or (None, None))) for lat, lng, role, label in clusters
    ]
    assert_same_rows(restaurants.new_dining_districts(spark, any_data_dir), expected)


def test_school_alias_suggestions(spark, any_data_dir):
    directory_schools = fetch_sql_rows(
        f"SELECT name_key, school FROM ({STAGE_SCHOOLS})", any_data_dir
    )
    waitlist_schools = fetch_sql_rows(
        f"SELECT DISTINCT school_name, name_key FROM ({STAGE_WAITLIST})", any_data_dir
    )
    expected = []
    for name, key in waitlist_schools:
        if key not in dict(directory_schools):
            candidates = [
                (edit_distance(key, directory_key), school)
                for directory_key, school in directory_schools
                if directory_key
                and (
                    directory_key.startswith(key + " ")
                    or edit_distance(key, directory_key) <= 2
                )
            ]
            distance, school = min(candidates, default=(None, None))
            expected.append((name, key, school, distance))
    assert_same_rows(waitlists.school_alias_suggestions(spark, any_data_dir), expected)


def test_shared_interest_groups(spark, any_data_dir):
    edges = {
        (("filer", filer), ("entity", entity))
        for filer, entity, code in get_current_holdings(
            any_data_dir, "filer_key, entity_key, schedule_code"
        )
        if filer and entity and code in ("ScheduleA2", "ScheduleC")
    }
    expected = []
    for component in brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    ):
        filers = [key for node_type, key in component if node_type == "filer"]
        entity_count = len(component) - len(filers)
        expected += [
            (filer, min(filers), len(filers), entity_count) for filer in filers
        ]
    assert_same_rows(disclosures.shared_interest_groups(spark, any_data_dir), expected)


def test_entity_influence_rank(spark, any_data_dir):
    pairs = filter(all, get_current_holdings(any_data_dir, "filer_key, entity_key"))
    ranks = brute_force.page_rank({(("filer", a), ("entity", b)) for a, b in pairs}, 20)
    expected = [(*node, degree, score) for node, degree, score in ranks]
    assert_same_rows(disclosures.entity_influence_rank(spark, any_data_dir), expected)


def test_similar_entity_names(spark, any_data_dir):
    keys = {key for (key,) in get_current_holdings(any_data_dir, "entity_key") if key}
    expected = brute_force.find_similar_pairs(keys, 0.7)
    assert_high_recall(disclosures.similar_entity_names(spark, any_data_dir), expected)


def test_read_sheet_csv_files(spark, any_data_dir):
    expected = [
        (file_id, *cells)
        for file_id, records in read_landed_csv_files(any_data_dir, "sheet").items()
        if records and all(len(cells) == 10 for cells in records)
        for cells in records
    ]
    assert_same_rows(landing.read_sheet_csv_files(spark, any_data_dir), expected)


def is_castable(data_type: str, cell: str) -> bool:
    try:
        if data_type == "boolean":
            return cell.lower() in ("true", "false")
        if data_type == "bigint":
            return (
                bool(re.fullmatch(r"[+-]?[0-9]+", cell))
                and -(2**63) <= int(cell) < 2**63
            )
        if data_type == "double":
            return set(cell) <= set("0123456789+-.eE \xa0") and math.isfinite(
                float(cell)
            )
        return date.fromisoformat(cell).isoformat() == cell
    except ValueError:
        return False


def test_read_csv_inferred(spark, any_data_dir):
    columns = defaultdict(list)
    for records in facility_files(any_data_dir):
        for name, *cells in zip(*records):
            columns[name] += cells
    expected = []
    for name, cells in columns.items():
        non_null = [cell for cell in cells if cell is not None]
        data_types = ("boolean", "bigint", "double", "date")
        valid_types = [
            dtype
            for dtype in data_types
            if non_null and all(is_castable(dtype, cell) for cell in non_null)
        ]
        expected.append(
            (
                name,
                [*valid_types, "string"][0],
                len(non_null),
                len(cells) - len(non_null),
            )
        )
    assert_same_rows(landing.read_csv_inferred(spark, any_data_dir), expected)


def test_new_source_map_feed(spark, any_data_dir):
    files = facility_files(any_data_dir)
    records = [dict(zip(header, cells)) for header, *body in files for cells in body]
    headers = ("facility_id", "name", "category", "lat", "lng", "address", "opened")
    table = pa.Table.from_pylist(
        records, pa.schema([(name, pa.string()) for name in headers])
    )
    valid_rows_sql = f"""
        FROM (SELECT DISTINCT facility_id, name, category, {sql.number("lat")} AS north,
                     {sql.number("lng")} AS east, address, {sql.day("opened")} FROM records)
        WHERE NOT {sql.is_blank("facility_id")} AND NOT {sql.is_blank("name")}
          AND (north + east IS NOT NULL OR NOT {sql.is_blank("address")})
        QUALIFY count(*) OVER (PARTITION BY facility_id) = 1"""
    expected = duckdb.from_arrow(table).query("records", valid_rows_sql).fetchall()
    assert_same_rows(landing.new_source_map_feed(spark, any_data_dir), expected)


def is_close_count(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_approx_rolling_inspected_sites(spark, any_data_dir):
    actual = sorted(
        restaurants.approx_rolling_inspected_sites(spark, any_data_dir).collect()
    )
    expected = sorted(fetch_sql_rows(EXACT_ROLLING_SITES, any_data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        is_close_count(estimate[2], exact[2])
        for estimate, exact in zip(actual, expected)
    )


def test_approx_distinct_disclosure_counts(spark, any_data_dir):
    exact_counts_sql = f"""
        SELECT year, schedule_code, count(*), count(DISTINCT filer_key), count(DISTINCT entity_key)
        FROM ({CURRENT_HOLDINGS}) WHERE year IS NOT NULL AND schedule_code IS NOT NULL
        GROUP BY ROLLUP (year, schedule_code)"""
    expected = {
        row[:3]: row[3:] for row in fetch_sql_rows(exact_counts_sql, any_data_dir)
    }
    actual = disclosures.approx_distinct_disclosure_counts(
        spark, any_data_dir
    ).collect()
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(all(map(is_close_count, row[3:], expected[row[:3]])) for row in actual)


def test_approx_amount_quantiles(spark, any_data_dir):
    amounts = defaultdict(list)
    for year, schedule, amount in get_current_holdings(
        any_data_dir, "year, schedule_code, amount_usd"
    ):
        if None not in (year, schedule, amount):
            amounts[year, schedule].append(amount)
    actual = disclosures.approx_amount_quantiles(spark, any_data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual], [(*key, len(amounts[key])) for key in amounts]
    )
    for year, schedule, item_count, *estimates in actual:
        sorted_amounts = sorted(amounts[year, schedule])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * item_count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * item_count), item_count)
            assert (
                sorted_amounts[min_rank - 1] - 0.005
                <= estimate
                <= sorted_amounts[max_rank - 1] + 0.005
            )


def test_approx_frequent_names(spark, any_data_dir):
    actual = disclosures.approx_frequent_names(spark, any_data_dir).collect()
    for kind in ("filer", "entity"):
        counts = Counter(
            key for (key,) in get_current_holdings(any_data_dir, f"{kind}_key") if key
        )
        total = counts.total()
        rows_by_name = {row.name_key: row for row in actual if row.name_kind == kind}
        assert {name for name in counts if counts[name] >= 0.005 * total} <= set(
            rows_by_name
        )
        for name, row in rows_by_name.items():
            assert counts[name] >= 0.004 * total
            assert abs(row.approx_items - counts[name]) <= 0.001 * total
            assert row.total_items == total
