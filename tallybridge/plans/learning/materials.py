"""Models that predict a material's type, net weight and migration risk."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)

from tallybridge.functions.dates import is_iso_date
from tallybridge.functions.numbers import is_finite
from tallybridge.functions.text import value_pattern
from tallybridge.model import MAKT, MARA, MATERIAL_TYPES, SRC_MARA
from tallybridge.operators.joins import lookup_join
from tallybridge.operators.ordering import sum_before
from tallybridge.operators.repeats import filter_unique_keys
from tallybridge.operators.tally import collapse_duplicates, pick_per_key
from tallybridge.plans.learning.training import HELD_OUT, TRAIN, role, with_probability
from tallybridge.plans.shared import with_migration_outcome
from tallybridge.sources.inputs import Inputs
from tallybridge.sources.scratch import materialize

# Number of hash buckets for words, which also bounds the set collected per material.
WORD_BUCKETS = 2**16

# Increasingly specific material groupings, each refining the previous level's weight estimate.
# Values are prior strengths: the class size at which its median and that estimate count equally.
WEIGHT_CLASSES = {
    (): 0,
    ("mtart", "meins"): 2,
    ("matkl",): 0.5,
    ("matkl", "mtart", "mbrsh"): 8,
}
# Clamps the log estimate so that the weight stays finite and positive as a double.
MAX_LOG_WEIGHT = 700


def suggest_material_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the material type where it is blank or invalid, training on the valid records.

    The naive Bayes features are the industry, group, unit, order of magnitude of the weight and the
    words of all descriptions. ``confidence`` is the model's probability for the predicted type.
    """
    inputs = Inputs(spark, data_dir)
    # Skip tokens with digits: sizes and part numbers do not generalise to other materials.
    word = explode(regexp_extract_all(lower("maktx"), lit(r"(?U)\b\p{L}{2,}+\b"), 0))
    buckets = collect_set(pmod(F.hash("word"), lit(WORD_BUCKETS))).alias("words")
    words = pick_per_key(
        inputs[MAKT].select("matnr", word.alias("word")), ["matnr"], buckets
    )
    valid_types = lit(list(MATERIAL_TYPES))
    attribute_hashes = expr(
        "array(hash('industry', mbrsh), hash('group', matkl), hash('unit', meins),"
        " hash('size', floor(log10(ntgew))))"
    )
    materials = materialize(
        filter_unique_keys(inputs[MARA], MARA.key)
        .join(words, "matnr", "left")
        .select(
            "matnr",
            role("matnr", col("mtart").isin(*MATERIAL_TYPES)),
            (array_position(valid_types, col("mtart")) - 1).alias("label"),
            concat(attribute_hashes, coalesce("words", array())).alias("terms"),
        )
    )
    hasher = HashingTF(inputCol="terms", outputCol="features", numFeatures=WORD_BUCKETS)
    is_train = col("role") == TRAIN
    train_df = materials.filter(is_train)
    inference_df = materials.filter(~is_train)
    # Predictions index into the sorted labels that occur in the training data.
    train_labels = sorted(
        row.label for row in train_df.select("label").distinct().collect()
    )
    if not train_labels:
        return inference_df.selectExpr(
            "matnr",
            "role",
            "STRING(NULL) AS predicted_mtart",
            "DOUBLE(NULL) AS confidence",
        )
    model = NaiveBayes(smoothing=0.01).fit(hasher.transform(train_df))
    label_names = lit([MATERIAL_TYPES[label] for label in train_labels])
    return model.transform(hasher.transform(inference_df)).select(
        "matnr",
        "role",
        label_names[col("prediction").cast("int")].alias("predicted_mtart"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def estimate_missing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a net weight for the materials that fail the weight check.

    The estimate starts from the global median log weight and is blended with the median of each
    more specific class, with larger classes counting more. Medians are robust to outliers such as
    weights that are off by a factor of 1000. An unseen class leaves the estimate unchanged.
    """
    is_labelled = is_finite("ntgew") & (col("ntgew") > 0)
    class_hashes_sql = ", ".join(
        f"xxhash64({', '.join([str(level), *(f'{c} IS NULL, {c}' for c in columns)])})"
        for level, columns in enumerate(WEIGHT_CLASSES)
    )
    materials = materialize(
        filter_unique_keys(Inputs(spark, data_dir)[MARA], MARA.key).select(
            "matnr",
            role("matnr", is_labelled),
            log("ntgew").alias("log_weight"),
            expr(f"array({class_hashes_sql}) AS classes"),
        )
    )
    memberships = materials.selectExpr(
        "*", "posexplode(classes) AS (level, class)"
    ).drop("classes")
    medians = materialize(_class_medians(memberships.filter(col("role") == TRAIN)))

    inference_df = memberships.filter(col("role") != TRAIN).drop("log_weight")
    pivot_exprs = (
        f"max({stat}) FILTER (WHERE level = {level}) AS {stat}_{level}"
        for level in range(len(WEIGHT_CLASSES))
        for stat in ("n", "median")
    )
    return (
        lookup_join(inference_df, medians, ["class"])
        .groupBy("matnr", "role")
        .agg(*map(expr, pivot_exprs))
        .withColumn("estimate", _blended_log_weight())
        .selectExpr(
            "matnr",
            "role",
            f"exp(sign(estimate) * least(abs(estimate), {MAX_LOG_WEIGHT})) AS predicted_weight",
        )
    )


def _class_medians(train_df: DataFrame) -> DataFrame:
    """Compute each class's size ``n`` and ``median`` log weight, independently of row order.

    Log weights are binned in steps of 0.01, so the range of a float bounds the bins per class.
    """
    weight_bin = expr("rint(log_weight * 100) / 100 AS median")
    class_window = Window.partitionBy("class")
    return (
        collapse_duplicates(train_df.select("class", weight_bin), "step_rows")
        .withColumn("n", F.sum("step_rows").over(class_window))
        .withColumn("below", sum_before("step_rows", class_window.orderBy("median")))
        .filter("(n + 1) DIV 2 - below BETWEEN 1 AND step_rows")
        .select("class", "n", "median")
    )


def _blended_log_weight() -> Column:
    """Blend each ``median_<level>`` into one estimate, weighted by its class size ``n_<level>``."""
    estimate = col("median_0")
    for level, prior_strength in enumerate(WEIGHT_CLASSES.values()):
        blend_factor = expr(f"nvl(n_{level} / (n_{level} + {prior_strength}D), 0)")
        estimate = (1 - blend_factor) * estimate + blend_factor * expr(
            f"nvl(median_{level}, 0)"
        )
    return estimate


def migration_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which source materials are likely to be lost or altered, training on a trial load.

    Features come only from the source row: its codes, creation year and weight format. The result
    holds each held-out material's predicted ``risk`` and its actual outcome.
    """
    inputs = Inputs(spark, data_dir)
    outcomes = with_migration_outcome(
        filter_unique_keys(inputs[SRC_MARA], MARA.key), inputs
    )
    derived_features = {
        "year": when(is_iso_date(col("ersda")), substring("ersda", 1, len("YYYY"))),
        "weight_form": regexp_replace(value_pattern("ntgew"), r"(.)\1++", "$1"),
    }
    feature_columns = ["mtart", "mbrsh", "matkl", "meins", *derived_features]
    materials = materialize(
        outcomes.withColumns(derived_features)
        .select("matnr", role("matnr", lit(True)), "is_defective", *feature_columns)
        .fillna("(null)", feature_columns)
    )
    train_df, held_out_df = (
        materials.filter(col("role") == name) for name in (TRAIN, HELD_OUT)
    )
    scored = with_probability(
        train_df, held_out_df, feature_columns, "is_defective", caution=3.0
    )
    return scored.select("matnr", "is_defective", col("probability").alias("risk"))
