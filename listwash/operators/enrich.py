"""Enrichment through a normalised name-and-ZIP key.

A person key is three normalised parts (first name, last name, ZIP) and a 64-bit hash of
them. A row has no key when a part is missing or the ZIP is the '00000' placeholder, so
placeholders can never match each other across tables (a single blank key shared by a
third of a table would otherwise produce a join of billions of false pairs). Joins compare
the three parts as well as the hash, so a hash collision cannot create a match.

Rate computations never join raw rows to raw rows: the reference side is reduced to one row
per key with its row count first, and the target keeps one row per target record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwash.functions.exprs import is_missing, norm_text, pct, round_half_up_ratio, rounded_mean_pct
from listwash.session import stored
from listwash.operators.reports import agg_rows, union_all

KEY_PARTS = ("first_name_norm", "last_name_norm", "zip_norm")


def key_parts(first: str, last: str, zip5: str) -> dict[str, Column]:
    """Normalised parts: names trimmed of spaces and lower-cased, ZIP trimmed."""
    return {"first_name_norm": norm_text(first), "last_name_norm": norm_text(last), "zip_norm": F.trim(F.col(zip5))}


def has_key() -> Column:
    """All three normalised parts present and the ZIP not the all-zero placeholder."""
    ok = F.lit(True)
    for p in KEY_PARTS:
        ok = ok & ~is_missing(p)
    return ok & (F.col("zip_norm") != "00000")


def with_join_key(df: DataFrame, first: str, last: str, zip5: str, guard: bool = True) -> DataFrame:
    """Add the normalised parts and ``join_key``, a 64-bit hash of the parts.

    ``xxhash64`` hashes each part in turn, seeded by the previous one, so part boundaries
    matter: ('ab', 'c') and ('a', 'bc') get different keys. With ``guard`` the key is NULL
    for rows without a usable key.
    """
    out = df.withColumns(key_parts(first, last, zip5))
    h = F.xxhash64(*[F.col(p) for p in KEY_PARTS])
    return out.withColumn("join_key", F.when(has_key(), h).otherwise(F.lit(None).cast("long")) if guard else h)


def reference_key_counts(ref_keyed: DataFrame) -> DataFrame:
    """One row per usable reference key with the number of reference rows holding it."""
    return ref_keyed.filter(F.col("join_key").isNotNull()).groupBy("join_key", *KEY_PARTS).agg(
        F.count(F.lit(1)).alias("_m")
    )


def with_match_count(target_keyed: DataFrame, ref_keyed: DataFrame) -> DataFrame:
    """Target rows with ``_m``, the number of matching reference rows (0 when none)."""
    counts = stored(reference_key_counts(ref_keyed), "reference_keys").withColumnRenamed("join_key", "_k")
    # Rows without a key match nothing; a number of their own keeps them from meeting in one task.
    spread = target_keyed.withColumn("_k", F.coalesce("join_key", F.monotonically_increasing_id()))
    joined = spread.join(counts, ["_k", *KEY_PARTS], "left").drop("_k")
    return joined.withColumn("_m", F.coalesce(F.col("_m"), F.lit(0)).cast("long"))


def enrich(
    target_keyed: DataFrame,
    ref_keyed: DataFrame,
    target_cols: Sequence[str],
    ref_cols: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Inner join on the key: one row per matching (target, reference) pair.

    A target row matching k reference rows gives k rows (that fan-out is the result). Rows
    without a key are filtered before the shuffle; adaptive execution splits a skewed key's
    partition on the larger side. ``where`` restricts the target (a one-state pilot, say);
    it is pushed into the target's scan.
    """
    if where is not None:
        target_keyed = target_keyed.filter(where)
    t = target_keyed.filter(F.col("join_key").isNotNull()).select("join_key", *KEY_PARTS, *target_cols)
    r = ref_keyed.filter(F.col("join_key").isNotNull()).select("join_key", *KEY_PARTS, *ref_cols)
    return t.join(r, ["join_key", *KEY_PARTS], "inner").select(*target_cols, *ref_cols)


def match_rate(target_keyed: DataFrame, ref_keyed: DataFrame) -> DataFrame:
    """Match rate counting target records, and counting pairs as an unreduced left join would."""
    m = with_match_count(target_keyed, ref_keyed)
    agg = m.agg(
        F.count(F.lit(1)).alias("r_total"),
        F.count_if(F.col("_m") >= 1).alias("r_matched"),
        F.sum(F.greatest(F.col("_m"), F.lit(1))).cast("long").alias("p_total"),
        F.sum("_m").cast("long").alias("p_matched"),
    )
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("records").alias("mode"), F.col("r_total").alias("total"), F.col("r_matched").alias("matched")),
                F.struct(
                    F.lit("pairs").alias("mode"),
                    F.coalesce(F.col("p_total"), F.lit(0)).alias("total"),
                    F.coalesce(F.col("p_matched"), F.lit(0)).alias("matched"),
                ),
            )
        )
    ).withColumn("match_rate_pct", pct("matched", "total"))


def match_rate_by_group(target_keyed: DataFrame, ref_keyed: DataFrame, by: str) -> DataFrame:
    """Per group of the target: records, matched records and rate, best rate first."""
    m = with_match_count(target_keyed, ref_keyed)
    out = m.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if(F.col("_m") >= 1).alias("matched_records")
    )
    out = out.withColumn("match_rate_pct", pct("matched_records", "total_records"))
    return out.orderBy(F.col("match_rate_pct").desc_nulls_last(), F.col(by).asc_nulls_first())


def state_rates(target_keyed: DataFrame, ref_keyed: DataFrame, by: str = "state") -> DataFrame:
    m = with_match_count(target_keyed, ref_keyed)
    return m.groupBy(by).agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("_m") >= 1).alias("matched"))


def match_rate_leaders(targets: Mapping[str, DataFrame], ref_keyed: DataFrame, by: str = "state") -> DataFrame:
    """Per target: pooled rate, mean of group rates, best and worst group and group count.

    All targets are tagged and unioned, so the reference is reduced to key counts once and
    joined once. Groups with a missing value are left out of the group statistics but not
    of the pooled rate. The per-group table is small (one row per target and group), so
    ranking it is cheap.
    """
    tagged = union_all(
        [df.select(F.lit(name).alias("target"), F.col(by), "join_key", *KEY_PARTS) for name, df in targets.items()]
    )
    m = with_match_count(tagged, ref_keyed)
    rates = m.groupBy("target", by).agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("_m") >= 1).alias("matched"))
    pooled = rates.groupBy("target").agg(pct(F.sum("matched"), F.sum("total")).alias("pooled_pct"))
    groups = rates.filter(~is_missing(by)).withColumn("_pct", pct("matched", "total"))
    best_w = Window.partitionBy("target").orderBy(F.col("_pct").desc(), F.col(by).asc())
    worst_w = Window.partitionBy("target").orderBy(F.col("_pct").asc(), F.col(by).asc())
    ranked = groups.withColumn("_best", F.row_number().over(best_w)).withColumn("_worst", F.row_number().over(worst_w))
    stats = ranked.groupBy("target").agg(
        rounded_mean_pct("_pct").alias("mean_state_pct"),
        F.max(F.when(F.col("_best") == 1, F.col(by))).alias("best_state"),
        F.max(F.when(F.col("_best") == 1, F.col("_pct"))).alias("best_pct"),
        F.max(F.when(F.col("_worst") == 1, F.col(by))).alias("worst_state"),
        F.max(F.when(F.col("_worst") == 1, F.col("_pct"))).alias("worst_pct"),
        F.count(F.lit(1)).cast("int").alias("states_counted"),
    )
    names = ref_keyed.sparkSession.createDataFrame([(name,) for name in targets], "target string")
    return names.join(pooled, "target", "left").join(stats, "target", "left").select(
        "target", "pooled_pct", "mean_state_pct", "best_state", "best_pct", "worst_state", "worst_pct",
        F.coalesce("states_counted", F.lit(0)).alias("states_counted"),
    )


def join_contamination(a: DataFrame, b: DataFrame, col: str, placeholders: Sequence[str]) -> DataFrame:
    """Per placeholder: rows and share on each side and the false pairs a join would make.

    Computed from two aggregates; the join itself is never run.
    """

    def side(df: DataFrame, prefix: str) -> DataFrame:
        total = F.count(F.lit(1))
        rows = [
            {
                "placeholder": F.lit(p),
                f"{prefix}_rows": F.count_if(F.col(col) == F.lit(p)),
                f"{prefix}_pct": pct(F.count_if(F.col(col) == F.lit(p)), total),
            }
            for p in placeholders
        ]
        return agg_rows(df, rows)

    joined = side(a, "a").join(F.broadcast(side(b, "b")), "placeholder")
    return joined.withColumn("false_pairs", F.col("a_rows") * F.col("b_rows"))


def enrichment_yield(population: DataFrame, target_keyed: DataFrame, ref_keyed: DataFrame, by: str = "state") -> DataFrame:
    """Per group present in both: population, the target's match rate and expected enriched rows."""
    rates = state_rates(target_keyed, ref_keyed, by)
    pop = population.groupBy(by).agg(F.count(F.lit(1)).alias("population"))
    joined = pop.join(rates, by, "inner")
    return joined.select(
        by,
        "population",
        pct("matched", "total").alias("rate_pct"),
        round_half_up_ratio(F.col("population").cast("decimal(19,0)") * F.col("matched"), F.col("total")).alias("expected_enriched"),
    )


def raw_and_clean_matches(target: DataFrame, ref: DataFrame, first: str, last: str, zip5: str, by: str) -> DataFrame:
    """Per group: records, records matching on raw parts and on normalised parts, and the gain.

    Raw parts are compared as stored (case and spaces matter, '' and '00000' allowed, NULL
    never matches); normalised parts follow the person-key rules.
    """
    raw_keys = (
        ref.select(F.col(first).alias("_f"), F.col(last).alias("_l"), F.col(zip5).alias("_z"))
        .dropna()
        .distinct()
        .withColumn("_raw_hit", F.lit(True))
    )
    t = target.select(by, first, last, zip5)
    t = t.join(raw_keys, (F.col(first) == F.col("_f")) & (F.col(last) == F.col("_l")) & (F.col(zip5) == F.col("_z")), "left")
    t_keyed = with_join_key(t, first, last, zip5)
    ref_keyed = with_join_key(ref, first, last, zip5)
    m = with_match_count(t_keyed, ref_keyed)
    out = m.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("_raw_hit").isNotNull()).alias("raw_matched"),
        F.count_if(F.col("_m") >= 1).alias("clean_matched"),
    )
    return out.withColumn("gain", F.col("clean_matched") - F.col("raw_matched"))
