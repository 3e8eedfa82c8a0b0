"""Tests for filer entity resolution and filing anomaly ranking. All people are fictional."""

import json
import random
from collections import Counter, defaultdict
from statistics import mean

from civicpress.learning import filer_identities, unusual_filings
from civicpress.plans.disclosures.staging import parse_items
from civicpress.session import session_conf
from civicpress.storage import ScratchTables
from tests.support import assert_same_rows, create_raw_table, sum_plan_metric


def create_typed_items(spark, items):
    return parse_items(create_raw_table(spark, "disclosure_items", items)).rows


def read_typed_items(spark, data_dir):
    items = spark.read.parquet(f"{data_dir}/audited_items.parquet")
    return parse_items(items).rows


def make_holding(name, department, year, entity="Elm Inc", position="Clerk"):
    filer = dict(filer_name=name, department_name=department, position_name=position)
    return dict(
        filer, report_year=year, content_json=json.dumps({"EntityName": entity})
    )


def count_intra_cluster_pairs(labels):
    return sum(size * (size - 1) // 2 for size in Counter(labels).values())


def test_links_name_variants_and_transfers_but_not_distinct_filers_with_same_name(
    spark,
):
    cases = {
        "is spelt in many ways": [
            ("Lee, Ann B.", "Parks", 2019),
            ("ANN LEE", "Parks", 2020),
            ("Lee, A.", "Parks", 2021),
            ("Lee, Ann Beth", "Harbor", 2022),
        ],
        "is a namesake": [
            ("Lee, Ann", "Zoo", year, "Ash Ltd") for year in (2019, 2022)
        ],
        "hands over": [
            *[("Doe, Jo", "Parks", year) for year in (2019, 2020)],
            *[("Doe, Jo", "Harbor", year) for year in (2020, 2021)],
        ],
        "returns": [
            ("Mo, Bo", "Parks", 2019),
            ("Mo, Bo", "Zoo", 2020),
            ("Mo, Bo", "Parks", 2021),
        ],
        "loses the comma": [("Poe, Ed", "Parks", 2019), ("POE ED", "Parks", 2020)],
        "is called Carl": [("Roe, Al Carl", "Parks", 2019)],
        "is called Chris": [("Roe, Al Chris", "Parks", 2019)],
        "has another initial": [("Roe, Al D.", "Harbor", 2020)],
    }
    items = [make_holding(*filing) for filings in cases.values() for filing in filings]
    actual = defaultdict(list)
    for row in sorted(
        filer_identities.resolve_identities(create_typed_items(spark, items)).collect()
    ):
        actual[row.official_id].append((row.filer_name, row.department, row.year))
    assert_same_rows(
        actual.values(), [sorted(f[:3] for f in group) for group in cases.values()]
    )


def test_pairwise_precision_and_recall_on_synthetic_filing_histories(spark):
    rng, items, true_ids = random.Random(3), [], {}
    name_formats = [
        "{0}, {1} {2}",
        "{0}, {1} {2[0]}.",
        "{1} {0}",
        "{0} {1}",
        "{0}, {1[0]}. {2[0]}.",
    ]
    for official in range(300):
        middle_name = rng.choice(["May", "Max", "Rue"])
        name_parts = f"Family{official % 120}", f"Given{official % 60}", middle_name
        assets = [f"Firm {rng.randrange(3000)}" for _ in range(3)] + ["Big Corp"] * (
            official % 2
        )
        department, position = (
            f"Office {rng.randrange(40)}",
            f"Grade {rng.randrange(6)}",
        )
        for year in range(2019, 2024):
            if rng.random() < 0.2:
                department = f"Office {rng.randrange(40)}"
            assets[rng.randrange(3)] = f"Firm {rng.randrange(3000)}"
            name = rng.choice(name_formats).format(*name_parts)
            true_ids[name, department, position, year] = official
            items += [
                make_holding(name, department, year, asset, position)
                for asset in assets
            ]
    rows = filer_identities.resolve_identities(
        create_typed_items(spark, items)
    ).collect()
    true_positives = count_intra_cluster_pairs(
        (row.official_id, true_ids[row[:4]]) for row in rows
    )
    assert (
        true_positives / count_intra_cluster_pairs(row.official_id for row in rows)
        >= 0.95
    )
    assert true_positives / count_intra_cluster_pairs(true_ids.values()) >= 0.95


def test_shuffle_bytes_per_item_are_bounded(spark, monkeypatch):
    original_write = ScratchTables.write
    shuffle_bytes = []

    def write_with_metrics(self, df):
        stored = original_write(self, df)
        shuffle_bytes.append(sum_plan_metric(df.select("*"), "Exchange", "dataSize"))
        return stored

    items = [
        make_holding(f"Family{official}, Al", "Parks", year, f"Firm {official} {asset}")
        for official in range(20)
        for year in range(2019, 2024)
        for asset in range(10)
    ]
    monkeypatch.setattr(ScratchTables, "write", write_with_metrics)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = filer_identities.resolve_identities(
            create_typed_items(spark, items)
        ).collect()
    assert sorted(Counter(row.official_id for row in rows).values()) == [5] * 20
    assert 0 < sum(shuffle_bytes) / len(items) < 1000


def test_resolved_identities_match_manual_reviews(spark, sample_dir):
    items = read_typed_items(spark, sample_dir)
    filings = filer_identities.with_official_id(
        items, filer_identities.resolve_identities(items)
    )
    official_ids = dict(filings.select("filing_id", "official_id").collect())
    outcomes = [
        (
            review.same_official,
            official_ids[review.filing_a] == official_ids[review.filing_b],
        )
        for review in spark.read.parquet(f"{sample_dir}/filer_reviews.parquet")
        .dropna()
        .collect()
        if review.filing_a in official_ids and review.filing_b in official_ids
    ]
    assert mean(label for label, prediction in outcomes if prediction) >= 0.95
    assert mean(prediction for label, prediction in outcomes if label) >= 0.95


def make_gift(filing, position, amount, **overrides):
    filer = dict(
        filing_id=filing, filer_name=filing, position_name=position, report_year=2023
    )
    content = dict(
        template_name="ScheduleD", content_json=json.dumps({"Amount": amount})
    )
    return filer | content | overrides


def test_flags_only_injected_anomalies_without_duplicates(spark):
    items = [
        make_gift("odd clerk", "Clerk", 5000),
        make_gift("only judge", "Judge", 900),
    ]
    for i in range(25):
        items.append(make_gift(f"clerk{i}", "Clerk", 40 + i))
        items.append(make_gift(f"mayor{i}", "Mayor", 6000 + 50 * i))
    for i in range(5):
        same_name_filer = dict(filer_name="Lee, Ann", department_name=f"Town {i}")
        items.append(make_gift(f"namesake {i}", "Clerk", 50, **same_name_filer))
        version = dict(filer_name="Roe, Al", is_superceded=i < 4)
        items.append(make_gift(f"version {i}", "Clerk", 50, **version))
    ranked = unusual_filings.rank_filings(
        unusual_filings.compute_filing_signals(create_typed_items(spark, items))
    )
    flagged = ranked.filter("is_flagged OR rank <= 2 OR amendments > 0")
    expected = [("odd clerk", "gift_usd", 0), ("version 4", "amendments", 4)]
    assert_same_rows(flagged.select("filing_id", "main_reason", "amendments"), expected)


def test_referred_filings_rank_above_cleared_filings(spark, sample_dir):
    signals = unusual_filings.compute_filing_signals(
        read_typed_items(spark, sample_dir)
    )
    ranked = unusual_filings.rank_filings(signals)
    audits = spark.read.parquet(f"{sample_dir}/filing_audits.parquet").dropna()
    rows = ranked.join(audits, "filing_id").collect()
    referred, cleared = (
        [row.rank for row in rows if row.was_referred == flag] for flag in (1, 0)
    )
    assert mean(a < b for a in referred for b in cleared) >= 0.9
