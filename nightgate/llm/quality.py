"""Document quality classification using a sparse rule ensemble over document-level text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from nightgate.llm.frames import unique_column_name, sanitized_text
from nightgate.llm.rule_ensemble import FitConfig, RuleEnsemble
from nightgate.llm.text_statistics import STATISTICS, text_statistics
from nightgate.session import ship_library

MAX_TRAINING_ROWS = 50_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: FitConfig = FitConfig(),
) -> RuleEnsemble:
    """Fit a model that predicts `labels.quality` from `text`, joined on `doc_id`. Print it to inspect its rules.

    At most `max_rows` labels are used, sampled by a hash of the id. This bounds the data broadcast and collected,
    and no text is shuffled. Labels other than 0 and 1, or with a null id, are ignored. Duplicate rows count once,
    and a document with conflicting labels counts once per label. With no valid labels, every score is 0.5.
    """
    ship_library(docs.sparkSession)
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("double"))
        .distinct()
    )
    sampled_labels = _sample_by_hash(
        valid_labels.join(docs.select("doc_id").hint("merge"), "doc_id", "left_semi"),
        max_rows,
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with_stats = labelled.select(
        "doc_id", "quality", text_statistics(sanitized_text()).alias("statistics")
    )
    sample = _sample_by_hash(
        with_stats.select("doc_id", "quality", "statistics.*").distinct(), max_rows
    ).toArrow()
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return RuleEnsemble.fit(features, sample["quality"].to_numpy(), config)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a `score` column with the probability that each document's full `text` is of good quality.

    Null text is scored as empty text, whose statistics are all 0. An existing `score` column is overwritten.
    """
    ship_library(docs.sparkSession)
    stats_col = unique_column_name(docs, "statistics")
    with_stats = docs.withColumn(stats_col, text_statistics(sanitized_text()))
    return with_stats.withColumn("score", model.probability(col(stats_col))).drop(
        stats_col
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    return df.orderBy(xxhash64("doc_id"), *df.columns).limit(max_rows)
