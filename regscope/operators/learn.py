"""Learned helpers: next-year forecasts, a field classifier and a suggestion ranker.

All training runs on Spark (aggregates or ``pyspark.ml``), over data that
Spark derives from the registry and the logs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def yearly_count_forecast(records: DataFrame) -> DataFrame:
    """Per type number: a least-squares linear trend of yearly counts, projected one year on.

    The history of a type runs from its first year to the registry's last
    year, with 0 for years without records. The sums of the normal equations
    are plain aggregates, so the fit is one distributed pass per type.
    """
    typed = records.where(F.col("mit_number").isNotNull() & (F.col("mit_number") != "") & F.col("year").isNotNull())
    counts = typed.groupBy("mit_number", "year").agg(F.count(F.lit(1)).alias("count"))
    # The registry's last year is one number, brought to the driver as such.
    last_year = typed.agg(F.max("year")).first()[0]
    spans = counts.groupBy("mit_number").agg(F.min("year").alias("first_year")).withColumn(
        "last_year", F.lit(last_year))
    years = spans.select("mit_number", "last_year", F.explode(F.sequence("first_year", "last_year")).alias("year"))
    hist = years.join(counts, ["mit_number", "year"], "left").fillna(0, ["count"])
    x = (F.col("year") - F.col("last_year")).cast("double")
    y = F.col("count").cast("double")
    sums = hist.groupBy("mit_number", "last_year").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
        F.max(F.when(x == 0, y)).alias("last_count"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    return fitted.select(
        "mit_number", (F.col("last_year") + 1).cast("int").alias("forecast_year"),
        F.col("n").cast("int").alias("history_years"), F.col("last_count").cast("long").alias("last_count"),
        F.col("slope").alias("trend_per_year"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope")).alias("forecast_count"))


def _char_features(text_col: str):
    """Stages turning ``text_col`` into hashed character 1- to 3-gram counts."""
    grams = [NGram(n=n, inputCol="_chars", outputCol=f"_g{n}") for n in (2, 3)]
    hashers = [HashingTF(numFeatures=1 << 14, inputCol=c, outputCol=f"_h{c}") for c in ("_chars", "_g2", "_g3")]
    assemble = VectorAssembler(inputCols=[h.getOutputCol() for h in hashers], outputCol="features")
    return [*grams, *hashers, assemble]


def _with_chars(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("_chars", F.split(F.lower(F.col(text_col)), ""))


def field_classifier(catalog: DataFrame, lookups: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Which search input a text belongs to, learnt from catalog values labelled by field.

    Rows: the held-out catalog values (``source`` 'holdout', ``field`` the
    true input) and every logged lookup text (``source`` 'lookup', ``field``
    the input it was typed into), each with ``predicted`` and ``confidence``.
    """
    labelled = _with_chars(catalog.select("field", F.col("value").alias("text")), "text")
    bucket = F.abs(F.xxhash64("field", "text")) % 1000
    train = labelled.where(bucket >= int(holdout * 1000))
    test = labelled.where(bucket < int(holdout * 1000)).withColumn("source", F.lit("holdout"))
    index = StringIndexer(inputCol="field", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep")
    lr = LogisticRegression(maxIter=60, regParam=0.001, family="multinomial")
    model = Pipeline(stages=[index, *_char_features("text"), lr]).fit(train)
    labels = model.stages[0].labels
    asked = _with_chars(lookups.select("field", F.col("query").alias("text")).where(F.col("text") != ""),
                        "text").withColumn("source", F.lit("lookup"))
    scored = model.transform(test.unionByName(asked))
    names = F.array(*[F.lit(x) for x in labels])
    probs = vector_to_array(F.col("probability"))
    return scored.select("source", "field", "text", names[F.col("prediction").cast("int")].alias("predicted"),
                         F.array_max(probs).alias("confidence"))


def suggestion_ranker(followups: DataFrame, value_counts: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Learn to put the suggestion a user picks first; rank every logged suggestion list.

    Training pairs are (lookup, suggested value) with label 1 for the value
    picked afterwards, from lookups that ended in a pick. Features: the
    server's position, where the typed text occurs in the value, whether it
    is a prefix, edit distance, lengths and how many records carry the value.
    Lookups are split by a hash of request_id; ``split`` tells which side a
    row is on. ``learned_rank`` orders each list by the model's probability.
    """
    pairs = followups.select("request_id", "field", "query", "picked",
                             F.posexplode("suggested").alias("server_pos", "value")).where(F.col("value").isNotNull())
    # Training reads the pairs several times.
    pairs = pairs.join(value_counts.select("field", "value", "records"), ["field", "value"], "left").checkpoint()
    lv, lq = F.lower(F.col("value")), F.lower(F.col("query"))
    feats = pairs.select(
        "request_id", "field", "query", "value", "server_pos", "picked",
        (F.col("value") == F.col("picked")).cast("double").alias("label"),
        F.col("server_pos").cast("double").alias("f_pos"),
        F.instr(lv, lq).cast("double").alias("f_at"),
        F.startswith(lv, lq).cast("double").alias("f_prefix"),
        F.levenshtein(lv, lq).cast("double").alias("f_dist"),
        F.length("value").cast("double").alias("f_len"),
        (F.length("value") - F.length("query")).cast("double").alias("f_extra"),
        F.log1p(F.coalesce(F.col("records"), F.lit(0))).alias("f_records"))
    cols = ["f_pos", "f_at", "f_prefix", "f_dist", "f_len", "f_extra", "f_records"]
    split = F.when(F.abs(F.xxhash64("request_id")) % 1000 < int(holdout * 1000), "holdout").otherwise("train")
    feats = feats.withColumn("split", split)
    train = feats.where((F.col("split") == "train") & F.col("picked").isNotNull())
    model = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"),
                             LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    scored = model.transform(feats).withColumn("learned_score", vector_to_array("probability")[1])
    w = Window.partitionBy("request_id").orderBy(F.desc("learned_score"), "server_pos")
    return scored.select("split", "request_id", "field", "query", "value", F.col("server_pos").cast("int"),
                         "learned_score", F.row_number().over(w).cast("int").alias("learned_rank"),
                         (F.col("label") == 1).alias("picked"))

