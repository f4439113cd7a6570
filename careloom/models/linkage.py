"""Probabilistic record linkage of patient ids, following Fellegi and Sunter (1969).

Each comparison multiplies the match odds by a likelihood ratio: the probability of its outcome
among matches (m) divided by its probability among non-matches (u).
"""

import math
from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    equal_null,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from careloom.functions.concepts import SEX_CODES
from careloom.functions.ordering import first_by
from careloom.functions.text import tidy_code
from careloom.operators.graphs import (
    connected_components,
    pairs_within_groups,
    row_pairs_within_groups,
)
from careloom.operators.joins import lookup, bloom_prefilter, union_all
from careloom.scratch import materialize, materialize_concurrently
from careloom.sources.hospital import HospitalSource

# The source (table, column) pairs for each kind of patient history event.
_HISTORY_SOURCES = {
    "stays": [("rss", "sej"), ("rum", "sej"), ("diag", "sej"), ("lab_demands", "sej")],
    "codes": [("diag", "diag")],
    "wards": [("rum", "um")],
}
_PAIR_KEYS = ["idpat_a", "idpat_b"]
_DAYS_IN_A_LIFETIME = 30_000


@dataclass(frozen=True)
class LinkageRates:
    """Parameters of the linkage model. Tune them on manually reviewed pairs from the site.

    Each tuple holds the m and u probabilities: agreement among matches, then among non-matches.
    Those for ``spelling`` and ``stay`` are per patient, because such collisions do not scale with
    the number of pairs. The u probability for ``birth`` comes from each date's frequency.
    """

    duplicate_share: float = 0.03
    spelling: tuple[float, float] = (0.2, 0.0001)
    stay: tuple[float, float] = (0.3, 0.015)
    birth: float = 0.95
    sex: tuple[float, float] = (0.98, 0.5)
    code: tuple[float, float] = (0.5, 0.3)
    ward: tuple[float, float] = (0.25, 0.18)


def score_patient_pairs(
    source: HospitalSource,
    rates: LinkageRates,
    *,
    placeholder: str,
    placeholder_birth: date,
    min_probability: float = 0.0,
) -> DataFrame:
    """Return candidate id pairs with their comparison results and ``match_probability``.

    Candidates are blocked on normalised id, on a shared stay, or on birth date and sex. The last
    rule is quadratic in the number of patients, so its pairs are scored without being shuffled.

    Returns exactly the pairs that score at least ``min_probability``. A common birth date is weaker
    evidence, so the threshold also bounds the size of the blocks that have to be paired.
    """
    history = _build_patient_history(source)
    event_counts, birth_dates, sexes = materialize_concurrently(
        history.groupBy("idpat").agg(count("*").alias("n_events")),
        _mode_per_patient(
            source["rss"].filter(col("ddn") != placeholder_birth), "ddn", "birth"
        ),
        _mode_per_patient(
            source["rum"].filter(col("rumsexe").isin(*SEX_CODES)), "rumsexe", "sex"
        ),
    )
    patients = materialize(
        _build_patient_profiles(event_counts, birth_dates, sexes, placeholder)
    )
    n_patients = max(patients.count(), 1)
    birth_date_counts = patients.groupBy("birth").agg(
        count("*").alias("n_born_that_day")
    )
    profiles = lookup(patients, materialize(birth_date_counts), "birth", "left")
    linked_pairs = materialize(
        _join_patient_profiles(_blocking_pairs(patients, history), profiles)
    )
    eligible_profiles = profiles
    eligible_history = history
    if min_probability > 0:
        max_probability = _max_demographic_probability(rates, n_patients)
        eligible_profiles = materialize(
            profiles.filter(max_probability >= min_probability)
        )
        eligible_history = bloom_prefilter(
            history, eligible_profiles, "idpat", always=True
        )
    pairs = linked_pairs.join(
        _shared_history(linked_pairs, history), _PAIR_KEYS, "left"
    ).unionByName(
        _demographic_only_pairs(eligible_profiles, eligible_history, linked_pairs),
        allowMissingColumns=True,
    )
    shared_count_cols = [f"n_shared_{kind}" for kind in _HISTORY_SOURCES]
    comparisons = pairs.select(
        *_PAIR_KEYS,
        (col("a.spelling") == col("b.spelling")).alias("same_spelling"),
        (col("a.birth") == col("b.birth")).alias("same_birth_date"),
        (col("a.sex") == col("b.sex")).alias("same_sex"),
        *(zeroifnull(name).alias(name) for name in shared_count_cols),
        "a.n_born_that_day",
    )
    probability = _match_probability(
        rates,
        n_patients,
        spelling=col("same_spelling"),
        stay=col("n_shared_stays") > 0,
        birth=col("same_birth_date"),
        sex=col("same_sex"),
        code=col("n_shared_codes") > 0,
        ward=col("n_shared_wards") > 0,
    )
    scored = comparisons.withColumn("match_probability", probability).drop(
        "n_born_that_day"
    )
    if min_probability > 0:
        return scored.filter(col("match_probability") >= min_probability)
    return scored


def build_merge_map(scored_pairs: DataFrame, *, min_probability: float) -> DataFrame:
    """Map each matched ``idpat`` to the patient's canonical id, ``surviving_idpat``."""
    matches = scored_pairs.filter(col("match_probability") >= min_probability).select(
        *_PAIR_KEYS
    )
    members = connected_components(matches).withColumnRenamed("node", "idpat")
    # Prefer a well-formed id over a padded or lower-case variant as the survivor.
    survivor = first_by("idpat", tidy_code("idpat") != col("idpat"), "idpat")
    survivors = members.groupBy("component").agg(survivor.alias("surviving_idpat"))
    return lookup(members, survivors, "component").drop("component")


def _build_patient_history(source: HospitalSource) -> DataFrame:
    """Return the events of each ``idpat`` as ``kind`` and ``value``, including duplicates."""
    events = union_all(
        source[table].select(
            "idpat", lit(kind).alias("kind"), col(column).alias("value")
        )
        for kind, columns in _HISTORY_SOURCES.items()
        for table, column in columns
    )
    return events.filter(isnotnull("idpat") & (col("value") != ""))


def _mode_per_patient(df: DataFrame, column: str, alias: str) -> DataFrame:
    value_counts = df.groupBy("idpat", column).count()
    return value_counts.groupBy("idpat").agg(
        first_by(column, -col("count"), column).alias(alias)
    )


def _build_patient_profiles(
    event_counts: DataFrame, birth_dates: DataFrame, sexes: DataFrame, placeholder: str
) -> DataFrame:
    """Return each non-placeholder id with its normalised form, birth date, sex and event count."""
    return (
        event_counts.join(birth_dates, "idpat", "full")
        .join(sexes, "idpat", "left")
        .withColumn("spelling", tidy_code("idpat"))
        .filter(col("spelling") != tidy_code(lit(placeholder)))
    )


def _blocking_pairs(patients: DataFrame, history: DataFrame) -> DataFrame:
    """Return all pairs of ids that share a normalised form or a stay.

    A hash collision between blocking keys only adds extra candidates, which then score low.
    """
    block_members = union_all(
        df.select("idpat", xxhash64(*blocking_cols).alias("block"))
        for df, blocking_cols in [
            (patients, ["spelling"]),
            (history.filter(col("kind") == "stays"), ["kind", "value"]),
        ]
    )
    return pairs_within_groups(block_members, "block", "idpat").toDF(*_PAIR_KEYS)


def _demographic_only_pairs(
    profiles: DataFrame, history: DataFrame, linked_pairs: DataFrame
) -> DataFrame:
    """Return pairs with the same birth date and sex that are not in ``linked_pairs``.

    These pairs share no stay. Each patient row carries arrays of its distinct codes and wards,
    bounded by the size of the code lists, and of the ids it is already linked to in its block.
    """
    kinds = [kind for kind in _HISTORY_SOURCES if kind != "stays"]
    set_aggs = (collect_set(when(col("kind") == kind, col("value"))) for kind in kinds)
    history_sets = (
        history.filter(col("kind").isin(kinds)).groupBy("idpat").agg(*set_aggs)
    )
    linked_ids = (
        linked_pairs.filter(
            (col("a.birth") == col("b.birth")) & equal_null("a.sex", "b.sex")
        )
        .groupBy(col("idpat_a").alias("idpat"))
        .agg(collect_list("idpat_b").alias("partners"))
    )
    block_members = (
        profiles.filter(isnotnull("birth"))
        .select(
            "idpat", struct("birth", "sex").alias("block"), struct("*").alias("patient")
        )
        .join(history_sets.toDF("idpat", *kinds), "idpat", "left")
        .join(linked_ids, "idpat", "left")
    )
    first, other = col("first"), col("other")
    is_linked = array_contains(first["partners"], other["idpat"]).eqNullSafe(True)
    pairs = row_pairs_within_groups(
        materialize(block_members), "block", "idpat"
    ).filter(~is_linked)
    shared = {
        f"n_shared_{kind}": array_intersect(first[kind], other[kind]) for kind in kinds
    }
    return pairs.select(
        first["idpat"].alias("idpat_a"),
        other["idpat"].alias("idpat_b"),
        first["patient"].alias("a"),
        other["patient"].alias("b"),
        *(
            array_size(values).cast("long").alias(name)
            for name, values in shared.items()
        ),
    )


def _join_patient_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    for side in "ab":
        side_profiles = profiles.select(
            col("idpat").alias(f"idpat_{side}"), struct("*").alias(side)
        )
        pairs = lookup(pairs, side_profiles, f"idpat_{side}")
    return pairs


def _shared_history(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Count each pair's shared stays, codes and wards, joining from the shorter history."""
    a_is_shorter = col("a.n_events") <= col("b.n_events")
    id_a, id_b = map(col, _PAIR_KEYS)
    oriented = pairs.select(
        *_PAIR_KEYS,
        when(a_is_shorter, id_a).otherwise(id_b).alias("shorter"),
        when(a_is_shorter, id_b).otherwise(id_a).alias("idpat"),
    )
    paired_ids = pairs.select(explode(array(id_a, id_b)).alias("idpat"))
    events = materialize(
        bloom_prefilter(history, paired_ids, "idpat", always=True).distinct()
    )
    shorter_history = events.withColumnRenamed("idpat", "shorter")
    return (
        lookup(
            lookup(oriented, shorter_history, "shorter"),
            events,
            events.columns,
            "left_semi",
        )
        .groupBy(*_PAIR_KEYS)
        .agg(
            *(
                count_if(col("kind") == kind).alias(f"n_shared_{kind}")
                for kind in _HISTORY_SOURCES
            )
        )
    )


def _max_demographic_probability(rates: LinkageRates, n_patients: int) -> Column:
    """Return an upper bound on a patient's match probability in any demographic-only pair."""
    fixed_agreement = {
        "spelling": lit(False),
        "stay": lit(False),
        "birth": when(isnotnull("birth"), True),
        "sex": when(isnotnull("sex"), True),
    }
    outcomes = product([lit(True), lit(False)], repeat=2)
    return greatest(
        *(
            _match_probability(
                rates, n_patients, **fixed_agreement, code=code, ward=ward
            )
            for code, ward in outcomes
        )
    )


def _match_probability(
    rates: LinkageRates, n_patients: int, **agreement: Column
) -> Column:
    """Compute the match probability from the ``agreement`` of each comparison in ``rates``."""

    def match_weight(agrees: Column, m_prob: float, u_prob: Column | float) -> Column:
        """Return the log likelihood ratio of a comparison, or 0 if its outcome is null."""
        u_col = lit(u_prob)
        ratio = when(agrees, m_prob / u_col).when(~agrees, (1 - m_prob) / (1 - u_col))
        return zeroifnull(log(ratio))

    pairs_per_patient = n_patients / 2
    # Exclude the pair itself from the birth date frequency, and keep that frequency above zero.
    n_other_births = greatest(col("n_born_that_day") - 2, lit(0))
    birth_u_prob = greatest(n_other_births / n_patients, lit(1 / _DAYS_IN_A_LIFETIME))
    log_odds = (
        math.log(rates.duplicate_share / pairs_per_patient)
        + match_weight(
            agreement["spelling"],
            rates.spelling[0],
            rates.spelling[1] / pairs_per_patient,
        )
        + match_weight(
            agreement["stay"], rates.stay[0], rates.stay[1] / pairs_per_patient
        )
        + match_weight(agreement["birth"], rates.birth, birth_u_prob)
        + match_weight(agreement["sex"], *rates.sex)
        + match_weight(agreement["code"], *rates.code)
        + match_weight(agreement["ward"], *rates.ward)
    )
    return 1 / (1 + exp(-log_odds))
