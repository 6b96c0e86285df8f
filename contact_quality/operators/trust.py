"""Truth discovery: which of several conflicting values to believe.

Sources claim values of persons' fields.  A value weighs as much as the sources behind
it are trusted; a source is trusted as much as its values are believed.  Both are
estimated in turn until they no longer change.  The trust in a source is another one for
each field.

Only who agrees with whom matters for that, not the values.  So persons with the same
pattern of agreement are counted together, and the rounds run over the few patterns
instead of all claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contact_quality.session import new_run_dir

#: Trust that moves less than this is settled; confidences closer than this are equal.
SETTLED, TIED = 1e-9, 1e-6


def agreements(claims: DataFrame) -> DataFrame:
    """(person_id, field, parts): per set of sources, how many values it claims and the smallest.

    However many values a person has, there are only as many parts as sets of sources.
    """
    values = claims.distinct().groupBy("person_id", "field", "value")
    # Each field has its own trust in a source.
    source = F.concat_ws(":", "field", "source")
    values = values.agg(F.sort_array(F.collect_set(source)).alias("sources"))
    sets = values.groupBy("person_id", "field", "sources").agg(
        F.count(F.lit(1)).alias("values"), F.min("value").alias("value")
    )
    part = F.struct("sources", "values", "value")
    return sets.groupBy("person_id", "field").agg(F.sort_array(F.collect_list(part)).alias("parts"))


def sources_weight(sources: Column, trust: dict[str, float]) -> Column:
    """The summed trust of some sources."""
    trusted = F.create_map(*[F.lit(x) for pair in trust.items() for x in pair])
    return F.aggregate(sources, F.lit(0.0), lambda total, source: total + trusted[source])


def all_weights(parts: Column, trust: dict[str, float]) -> Column:
    """The summed weight of all values of a person."""
    return F.aggregate(
        parts, F.lit(0.0), lambda total, x: total + x["values"] * sources_weight(x["sources"], trust)
    )


def source_trust(agreed: DataFrame) -> dict[str, float]:
    """The trust in each source of each field, from :func:`agreements`."""
    pattern = F.transform("parts", lambda x: F.struct(x["sources"].alias("sources"), x["values"].alias("values")))
    folder = new_run_dir(agreed.sparkSession, "source-agreement")
    agreed.groupBy(pattern.alias("parts")).agg(F.count(F.lit(1)).alias("persons")).write.parquet(folder)
    patterns = agreed.sparkSession.read.parquet(folder)
    sets = patterns.select("parts", "persons", F.explode("parts").alias("part")).groupBy("part.sources")
    counts = sets.agg(F.sum(F.col("persons") * F.col("part.values")).alias("n")).collect()
    claims = {source: sum(x.n for x in counts if source in x.sources) for row in counts for source in row.sources}
    trust, moved = dict.fromkeys(claims, 1.0), 1.0
    while claims and moved > SETTLED:
        share = sources_weight(F.col("part.sources"), trust) / all_weights(F.col("parts"), trust)
        believed = sets.agg(F.sum(F.col("persons") * F.col("part.values") * share).alias("n")).collect()
        settled = {x: sum(row.n for row in believed if x in row.sources) / n for x, n in claims.items()}
        moved = max(abs(settled[x] - trust[x]) for x in claims)
        trust = settled
    return trust


def trusted_values(claims: DataFrame) -> DataFrame:
    """person_id, field, value and confidence: the value to believe for each person and field.

    ``claims`` has person_id, field, source and value, none of them NULL; repeated claims
    count once.  Of equally credible values, the smallest text is taken.
    """
    spark = claims.sparkSession
    folder = new_run_dir(spark, "claims")
    agreements(claims).write.parquet(folder)
    agreed = spark.read.parquet(folder)
    trust = source_trust(agreed)
    if not trust:
        return claims.select("person_id", "field", "value", F.lit(0.0).alias("confidence"))
    total = all_weights(F.col("parts"), trust)
    rated = F.transform(
        "parts",
        lambda x: F.struct((sources_weight(x["sources"], trust) / total).alias("confidence"), x["value"].alias("value")),
    )
    best = F.array_max(F.transform("rated", lambda x: x["confidence"]))
    rows = agreed.select("person_id", "field", rated.alias("rated")).withColumn("best", best)
    tied = F.filter("rated", lambda x: x["confidence"] >= F.col("best") - TIED)
    chosen = F.array_min(F.transform(tied, lambda x: F.struct(x["value"].alias("value"), x["confidence"].alias("confidence"))))
    return rows.select("person_id", "field", chosen.alias("chosen")).select("person_id", "field", "chosen.*")
