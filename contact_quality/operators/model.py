"""Phone validity model: how likely a phone version is to reach its person.

Contact campaigns label some versions ``reached``, ``wrong_number`` or
``no_answer``.  A logistic regression learns ``reached`` from the shape of
the phone (lengths of area code and local number, letters, padding, runs of
equal digits, ascending runs, placeholder numbers), its kind, its slot and
the layout and year of its change time.  Features are built with Spark
expressions straight into a vector, and the model is fitted and applied with
Spark ML, so training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contact_quality.functions import DIGIT_RUN_PATTERN, SEQUENCE_PATTERN

REACHED = "reached"
LABEL_CUTOFF = "2024-01-01"

_PHONE_KINDS = ("mobile", "home", "work")
_LENGTHS = tuple(range(0, 11))


def _one_hot(value: Column, levels) -> list[Column]:
    """Indicators for each level, for any other value and for NULL."""
    hits = [F.coalesce(value == F.lit(v), F.lit(False)).cast("double") for v in levels]
    other = (value.isNotNull() & ~value.isin(*levels)).cast("double")
    return hits + [other, value.isNull().cast("double")]


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("double")


def feature_columns() -> list[Column]:
    """Numeric features of a phone version, from its own columns only."""
    prefix, line = F.col("prefix"), F.col("line")
    p, ln = F.trim(prefix), F.trim(line)
    changed = F.col("changed_at")
    year = F.substring(changed, 1, 4).try_cast("int")
    feats: list[Column] = []
    feats += _one_hot(F.length(ln), _LENGTHS)
    feats += _one_hot(F.length(p), (0, 1, 2, 3, 4, 5, 6))
    feats += _one_hot(F.col("phone_kind"), _PHONE_KINDS)
    feats += _one_hot(F.col("seq"), (1, 2, 3))
    feats += [
        _flag(line.rlike("[^0-9 ]")),
        _flag(line.rlike("[A-Za-z]")),
        _flag(line.rlike(" $")),
        _flag(line.rlike("^ ")),
        _flag(prefix.rlike("^ ")),
        _flag(prefix.startswith("+")),
        _flag(ln.rlike(DIGIT_RUN_PATTERN)),
        _flag(F.concat(p, ln).rlike(SEQUENCE_PATTERN)),
        _flag(ln.rlike("^([0-9])\\1*$")),
        _flag(ln.rlike("^[0-9]+$")),
        _flag(changed.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}-")),
        _flag(changed.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} ")),
        _flag(changed.startswith("0001-")),
        changed.isNull().cast("double"),
        F.coalesce(((year - F.lit(2012)) / F.lit(13.0)).cast("double"), F.lit(0.0)),
    ]
    return feats


def with_features(history: DataFrame) -> DataFrame:
    return history.withColumn(
        "features", array_to_vector(F.array(*[f.cast("double") for f in feature_columns()]))
    )


def labelled(history: DataFrame) -> DataFrame:
    return history.where(F.col("contact_outcome").isNotNull()).withColumn(
        "label", (F.col("contact_outcome") == F.lit(REACHED)).cast("double")
    )


def training_rows(history: DataFrame, cutoff: str = LABEL_CUTOFF) -> DataFrame:
    """Labelled versions that arrived before ``cutoff``."""
    return labelled(history).where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp"))


def held_out_rows(history: DataFrame, cutoff: str = LABEL_CUTOFF) -> DataFrame:
    """Labelled versions that arrived on or after ``cutoff``."""
    return labelled(history).where(F.col("loaded_at") >= F.lit(cutoff).cast("timestamp"))


def fit(history: DataFrame, cutoff: str = LABEL_CUTOFF) -> LogisticRegressionModel:
    lr = LogisticRegression(maxIter=100, regParam=1e-3, elasticNetParam=0.0)
    return lr.fit(with_features(training_rows(history, cutoff)))


def score(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Rows with ``p_reached``, the model's probability of reaching the person."""
    scored = model.transform(with_features(rows))
    return scored.withColumn("p_reached", vector_to_array("probability")[1])


def phone_validity(history: DataFrame, cutoff: str = LABEL_CUTOFF) -> DataFrame:
    """Fit on versions labelled before ``cutoff``; score those labelled after."""
    model = fit(history, cutoff)
    return score(model, held_out_rows(history, cutoff)).select(
        "person_id", "changed_at", "seq", "prefix", "line", "p_reached"
    )
