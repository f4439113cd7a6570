"""Fuzzy name matching to suggest standard concepts for local lab tests.

Local names are short, truncated and misspelt, while standard names are long. A concept's score is
therefore the IDF-weighted fraction of the local name's trigrams that it contains. Existing
mappings are not used, so the suggestions can cross-check them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    log1p,
    row_number,
    sequence,
    split,
    substr,
    zeroifnull,
)

from careloom.functions.text import fold_name
from careloom.operators.joins import lookup
from careloom.scratch import materialize

# How many of a name's rarest trigrams are used to find its initial candidates.
_SEED_TRIGRAMS = 3

# Weights are scaled to integers so that sums, and therefore ties, do not depend on row order.
_WEIGHT_SCALE = 1000


def find_best_matches(
    names: DataFrame, candidates: DataFrame, *, n_best: int
) -> DataFrame:
    """Return the top ``n_best`` candidates per ``name_id``, with rank (``place``) and ``score``.

    Both inputs need their id column (``name_id`` or ``candidate_id``) and a ``name``. Prefix
    filtering gives an exact result without scoring every pair: seed matches set a threshold per
    name, and a candidate cannot reach it by sharing only the most frequent trigrams whose total
    weight is below it. Candidate generation skips those trigrams, which avoids a near cross join.
    """
    index = materialize(_extract_trigrams(candidates, "candidate_id"))
    query_trigrams = materialize(
        _weight_trigrams(_extract_trigrams(names, "name_id"), index, candidates.count())
    )
    lowest_ids = [
        row.candidate_id for row in candidates.orderBy("candidate_id").take(n_best)
    ]
    # Pad with zero-score candidates so that names without matches still get a full ranking.
    fallback_pairs = names.select(
        "name_id", explode(lit(lowest_ids).cast("array<bigint>"))
    )

    def rank_candidates(trigrams: DataFrame) -> DataFrame:
        pairs = (
            lookup(trigrams, index, "triple")
            .select("name_id", "candidate_id")
            .distinct()
        )
        shared = lookup(
            lookup(pairs, query_trigrams, "name_id"), index, ["candidate_id", "triple"]
        )
        by_weight = Window.partitionBy("name_id").orderBy(
            desc("weight"), "candidate_id"
        )
        return (
            shared.select(*pairs.columns, "weight", "name_weight")
            .unionByName(fallback_pairs.toDF(*pairs.columns), allowMissingColumns=True)
            .groupBy(*pairs.columns)
            .agg(
                zeroifnull(F.sum("weight")).alias("weight"),
                F.max("name_weight").alias("whole"),
            )
            .withColumn("place", row_number().over(by_weight))
            .filter(col("place") <= n_best)
        )

    seed_matches = rank_candidates(
        query_trigrams.filter(col("rarity") <= _SEED_TRIGRAMS)
    )
    thresholds = seed_matches.groupBy("name_id").agg(F.min("weight").alias("bar"))
    prefix_trigrams = query_trigrams.join(thresholds, "name_id").filter(
        col("weight_from_here") >= col("bar")
    )
    score = zeroifnull(col("weight") / col("whole")).alias("score")
    return rank_candidates(prefix_trigrams).select(
        "name_id", "place", "candidate_id", score
    )


def _extract_trigrams(df: DataFrame, id_col: str) -> DataFrame:
    """Return the distinct character trigrams of each name, padding each word with spaces."""
    start_positions = explode(sequence(lit(1), length("word") - 2))
    return (
        df.select(id_col, explode(split(fold_name("name"), " ")).alias("word"))
        .filter(col("word") != "")
        .withColumn("word", concat(lit(" "), "word", lit(" ")))
        .select(id_col, "word", start_positions.alias("start"))
        .select(id_col, substr("word", "start", lit(3)).alias("triple"))
        .distinct()
    )


def _weight_trigrams(
    trigrams: DataFrame, index: DataFrame, n_candidates: int
) -> DataFrame:
    """Return the trigrams found in ``index``, weighted by IDF and ranked by rarity per name.

    ``weight_from_here`` is the cumulative weight of a trigram and all more frequent ones.
    """
    idf = log1p(n_candidates / (zeroifnull("count") + 1))
    name_window = Window.partitionBy("name_id")
    by_frequency_desc = name_window.orderBy(desc("count"), desc("triple"))
    return (
        lookup(trigrams, index.groupBy("triple").count(), "triple", "left")
        .withColumn("weight", ceil(idf * _WEIGHT_SCALE))
        .withColumn("name_weight", F.sum("weight").over(name_window))
        .filter(isnotnull("count"))
        .withColumn("weight_from_here", F.sum("weight").over(by_frequency_desc))
        .withColumn("rarity", row_number().over(name_window.orderBy("count", "triple")))
    )
