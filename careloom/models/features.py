"""Stay-level features available at admission and at discharge.

No feature uses data from later stays. This prevents leakage: a stay can be scored on the day the
score is needed, and evaluation metrics reflect production performance.
"""

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    lit,
    log2,
    stack,
    substring,
    try_divide,
    unix_date,
    weekday,
    when,
    year,
)

from careloom.extracts.stays import (
    STAY_KEY,
    date_bounds,
    get_principal_diagnoses,
    clean_stay_fragments,
    summarise_stay_wards,
)
from careloom.functions.dates import floor_to_tens
from careloom.operators.joins import lookup
from careloom.scratch import checkpoint
from careloom.site import Blocklist

ADMISSION_FEATURES = (
    "weekday",
    "age_band",
    "sex",
    "um_entree",
    "mode_entree",
    "principal_code",
    "principal_category",
    "principal_chapter",
    "recent_stays",
    "yearly_stays",
    "time_since_discharge",
    "usual_nights",
)
DISCHARGE_FEATURES = (
    *ADMISSION_FEATURES,
    "length",
    "mode_sortie",
    "um_mode_hospitalisation",
)


def prepare_model_stays(rss: DataFrame, blocklist: Blocklist) -> DataFrame:
    """Return stays with valid start and end dates, plus ``nights`` and their RSS birth date."""
    return checkpoint(
        clean_stay_fragments(rss, blocklist)
        .groupBy(*STAY_KEY)
        .agg(*date_bounds(), F.min("ddn").alias("ddn"))
        .withColumn("nights", datediff("end_date", "start_date"))
        .filter(col("nights") >= 0)
    )


def with_features(
    stays: DataFrame, all_stays: DataFrame, rum: DataFrame, diag: DataFrame
) -> DataFrame:
    """Add the ``DISCHARGE_FEATURES`` columns to ``stays``, using ``all_stays`` for patient history.

    All features are categorical strings, with nulls filled as "unknown".
    """
    stay_details = summarise_stay_wards(rum).join(
        get_principal_diagnoses(diag), "sej", "full"
    )
    with_history = lookup(
        stays, _summarise_prior_stays(all_stays), ["idpat", "start_date"]
    )
    enriched = lookup(with_history, stay_details, "sej", "left").withColumns(
        {
            "weekday": weekday("start_date"),
            "age_band": floor_to_tens(year("start_date") - year("ddn")),
            # In a CIM10 code, the first character is the chapter and the first three the category.
            "principal_chapter": substring("principal_code", 1, 1),
            "principal_category": substring("principal_code", 1, 3),
            "length": _log2_bucket(col("nights")),
        }
    )
    feature_cols = (col(name).cast("string") for name in DISCHARGE_FEATURES)
    return enriched.select(*stays.columns, *feature_cols).fillna(
        "unknown", list(DISCHARGE_FEATURES)
    )


def fit_category_encoder(
    df: DataFrame, input_col: str, output_col: str
) -> CountVectorizerModel:
    """Fit a multi-hot encoder from category arrays in ``input_col`` to vectors in ``output_col``.

    Each category in ``df`` gets its own dimension. Unseen categories are ignored.
    """
    max_vocab_size = 2**31 - 1
    vectorizer = CountVectorizer(
        inputCol=input_col, outputCol=output_col, binary=True, vocabSize=max_vocab_size
    )
    return vectorizer.fit(df)


def _summarise_prior_stays(stays: DataFrame) -> DataFrame:
    """For each patient and day, summarise the stays that ended before that day."""
    events = stack(lit(2), "end_date", "nights", "start_date", lit(None))
    # Pre-aggregate to one row per day to bound the size of each window partition.
    daily_totals = (
        stays.select("idpat", events.alias("day", "nights"))
        .groupBy("idpat", "day")
        .agg(count("nights").alias("n_ended"), F.sum("nights").alias("nights"))
    )
    patient_window = Window.partitionBy("idpat").orderBy(unix_date("day"))
    prior_days = patient_window.rangeBetween(Window.unboundedPreceding, -1)
    last_discharge = F.max(when(col("n_ended") > 0, col("day"))).over(prior_days)
    mean_nights = try_divide(
        F.sum("nights").over(prior_days), F.sum("n_ended").over(prior_days)
    )
    return daily_totals.select(
        "idpat",
        col("day").alias("start_date"),
        _log2_bucket(F.sum("n_ended").over(patient_window.rangeBetween(-30, -1))).alias(
            "recent_stays"
        ),
        _log2_bucket(
            F.sum("n_ended").over(patient_window.rangeBetween(-365, -1))
        ).alias("yearly_stays"),
        _log2_bucket(datediff("day", last_discharge)).alias("time_since_discharge"),
        _log2_bucket(mean_nights).alias("usual_nights"),
    )


def _log2_bucket(value: Column) -> Column:
    """Bucket a count on a log2 scale: 0, 1, 2 to 3, 4 to 7 and so on."""
    return ceil(log2(value + 1))
