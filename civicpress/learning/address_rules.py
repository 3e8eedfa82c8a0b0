"""Mine missing address normalization rules from confirmed matches whose keys still differ.

The two keys of a pair are aligned token by token. A substituted token suggests an abbreviation,
and extra trailing tokens suggest a unit. A typo also looks like an abbreviation, but it occurs on
a single street, whereas a valid rule has support across many.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from civicpress.functions import ColumnOrName
from civicpress.functions.keys import address_key, name_key
from civicpress.operators.aggregates import union_batches
from civicpress.operators.columns import evaluate_once
from civicpress.operators.filters import drop_blank
from civicpress.operators.joins import SITE_KEYS, with_site_keys
from civicpress.storage import checkpointed

FOLDS = 5

_RULE_COLUMNS = ["rule_kind", "pattern", "replacement"]
_OUTCOMES = ("matches", "mismatches")


def _tokenize(key: ColumnOrName) -> Column:
    return regexp_extract_all(key, lit(r"(,|[^\s,]+)"))


def _join_tokens_sql(tokens: str) -> str:
    return f"replace(array_join({tokens}, ' '), ' ,', ',')"


def _unit_pattern_sql(tokens: str) -> str:
    """Build SQL for a suffix pattern, replacing each token that contains a digit with ``<n>``."""
    return rf"regexp_replace({_join_tokens_sql(tokens)}, r'[^\s,]*\d[^\s,]*', '<n>')"


def mine_rules(
    reviews: DataFrame, min_streets: int = 3, min_precision: float = 0.8
) -> DataFrame:
    """Return the rules supported by labelled pairs on at least ``min_streets`` streets.

    A street is identified by the non-numeric tokens both addresses share. ``matches`` counts the
    confirmed pairs that need a rule. ``mismatches`` counts rejected pairs with the same name and
    house number that it would make more similar; other rejected pairs cannot match under any rule.
    ``precision`` weights each street equally.

    Streets are also split into folds for cross-validation. ``held_out_matches`` and
    ``held_out_mismatches`` count a fold's pairs if the other folds alone would yield the rule.
    """
    fold_stats = checkpointed(
        _extract_candidate_rules(reviews)
        .groupBy(*_RULE_COLUMNS, "street")
        .agg(
            expr("count_if(is_match) AS matches"),
            expr("count_if(NOT is_match) mismatches"),
        )
        .groupBy(*_RULE_COLUMNS, pmod(xxhash64("street"), lit(FOLDS)).alias("fold"))
        .agg(
            *[F.sum(name).alias(name) for name in _OUTCOMES],
            expr("count_if(matches > 0) AS streets"),
            expr("sum(matches / (matches + mismatches)) AS votes"),
            count("*").alias("voters"),
        )
    )
    totals = fold_stats.groupBy(*_RULE_COLUMNS).agg(
        *[F.sum(name).alias(f"all_{name}") for name in ("streets", "votes", "voters")]
    )
    mined_out_of_fold = f"""all_streets - streets >= {min_streets}
        AND all_votes - votes >= {min_precision} * (all_voters - voters)"""
    held_out = [
        f"sum(if({mined_out_of_fold}, {name}, 0)) AS held_out_{name}"
        for name in _OUTCOMES
    ]
    rules = (
        fold_stats.join(totals, _RULE_COLUMNS)
        .groupBy(*_RULE_COLUMNS)
        .agg(
            *[F.sum(name).alias(name) for name in (*_OUTCOMES, "streets")],
            expr("sum(votes) / sum(voters) AS precision"),
            *map(expr, held_out),
        )
    )
    return rules.filter(
        (col("streets") >= min_streets) & (col("precision") >= min_precision)
    )


def _extract_candidate_rules(reviews: DataFrame) -> DataFrame:
    """Return one row per candidate rule for each labelled pair whose keys differ.

    Tokens are aligned from the start. If that fails, for example because one key has an extra
    token, they are aligned from the end.
    """
    pairs = evaluate_once(
        reviews.filter("is_match IS NOT NULL"),
        a=_tokenize(address_key("registry_address")),
        b=_tokenize(address_key("inspection_address")),
    )
    same_name = name_key("registry_name") == name_key("inspection_name")
    pairs = pairs.filter((col("a") != col("b")) & (col("is_match") | same_name))
    is_similar = r"left(x, 1) = left(y, 1) AND (x || y) RLIKE r'\A\p{L}+\z'"
    conflicts = f"zip_with(a, b, (x, y) -> (x = y OR {is_similar}) IS FALSE)"

    def abbreviations_sql(a: str, b: str) -> str:
        return f"""zip_with({a}, {b}, (x, y) -> if(
            {is_similar} AND length(x) <> length(y)
                AND NOT array_contains(a, y) AND NOT array_contains(b, x),
            struct('abbreviation' AS rule_kind, if(length(x) > length(y), x, y) AS pattern,
                   if(length(x) > length(y), y, x) AS replacement),
            NULL))"""

    right_aligned_rules = (
        f"if(lines_up, array(), {abbreviations_sql('reverse(a)', 'reverse(b)')})"
    )
    trailing_tokens = "slice(a, size(b) + 1, size(a)) || slice(b, size(a) + 1, size(b))"
    unit_rule = f"""if(lines_up AND size(a) <> size(b) AND arrays_overlap(a, b),
        struct('unit' AS rule_kind, {_unit_pattern_sql(trailing_tokens)} AS pattern, '' AS replacement),
        NULL)"""
    candidates = f"concat({abbreviations_sql('a', 'b')}, {right_aligned_rules}, array({unit_rule}))"
    return (
        pairs.selectExpr(
            "a", "b", "is_match", f"NOT array_contains({conflicts}, true) AS lines_up"
        )
        .filter("is_match OR lines_up")
        .distinct()
        .selectExpr(
            "is_match",
            r"filter(array_intersect(a, b), word -> word RLIKE r'\p{L}{2}') AS street",
            f"inline(array_distinct(array_compact({candidates})))",
        )
    )


def with_impact(
    rules: DataFrame, registry: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Add impact metrics for each rule applied in isolation.

    ``sites_changed`` counts the distinct site keys it rewrites in either source. ``sites_linked``
    counts the previously unmatched inspection sites that would then match a registry entry.
    """
    rules = checkpointed(rules)
    raw_sites = union_batches(
        registry.selectExpr(
            "dba_name name", "full_business_address address", "true known"
        ),
        inspections.selectExpr(
            "dba name", "street_address_clean address", "false known"
        ),
    )
    sites = checkpointed(
        drop_blank(with_site_keys(raw_sites, "name", "address"), *SITE_KEYS)
        .groupBy(*SITE_KEYS)
        .agg(F.max("known").alias("known"))
    )
    rewrite_counts = (
        _apply_rules(sites, rules)
        .groupBy(*_RULE_COLUMNS, "name_key", col("new_key").alias("addr_key"))
        .agg(count("*").alias("changed"), count_if(~col("known")).alias("unlinked"))
    )
    # Rewritten sites can match each other or any site that already has the new key.
    impact = (
        rewrite_counts.join(sites, list(SITE_KEYS), "left")
        .selectExpr(
            *_RULE_COLUMNS,
            "changed",
            "if(known OR changed > unlinked, unlinked + int(known IS FALSE), 0) AS linked",
        )
        .groupBy(*_RULE_COLUMNS)
        .agg(
            F.sum("changed").alias("sites_changed"),
            F.sum("linked").alias("sites_linked"),
        )
    )
    return rules.join(impact, _RULE_COLUMNS, "left").fillna(
        0, ["sites_changed", "sites_linked"]
    )


def _apply_rules(sites: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per site and applicable rule, with the resulting ``new_key``."""
    suffix = _unit_pattern_sql("slice(tokens, pos + 1, size(tokens))")
    candidates = (
        sites.withColumn("tokens", _tokenize("addr_key"))
        .selectExpr("*", "posexplode(tokens)")
        .selectExpr(
            "*",
            f"stack(2, 'abbreviation', col, 'unit', {suffix}) AS (rule_kind, pattern)",
        )
        .filter("rule_kind = 'abbreviation' OR pos > 0")
    )
    new_tokens = """if(rule_kind = 'unit', slice(tokens, 1, pos),
                       transform(tokens, word -> if(word = pattern, replacement, word)))"""
    return (
        candidates.join(rules, ["rule_kind", "pattern"])
        .selectExpr(
            *_RULE_COLUMNS,
            *SITE_KEYS,
            "known",
            f"{_join_tokens_sql(new_tokens)} AS new_key",
        )
        .distinct()
    )
