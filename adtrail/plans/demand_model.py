"""Name what every customer message asks for, learned from the messages that keywords settle."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.text import folded
from adtrail.plans.dashboard import DEFAULT_TOPICS, matching_topics
from adtrail.plans.inbox import inbound
from adtrail.staging import staged

WORD_FEATURES, PAIR_FEATURES = 1 << 14, 1 << 15


def learn_demand_topics(messages: DataFrame, keywords: dict[str, list[str]] | None = None) -> DataFrame:
    """Per inbound message with a text: message_id, label, held_out, topic and confidence.

    label is the topic whose keywords the text has, if it is just one. A
    logistic regression on words and word pairs learns the labels, each
    distinct text once, weighted by the logarithm of its number of messages.
    A fifth of the distinct texts is held out to judge the model by, but never
    the only text of a topic. All of it
    sees texts in NFC and lower case only, so that texts equal in that form
    are treated alike. topic is NULL if no message has a label to learn from.
    """
    rows = inbound(messages).where(r"body rlike '(?U)\\S'").select("message_id", folded("body").alias("text"))
    topics = matching_topics(DEFAULT_TOPICS if keywords is None else keywords, F.col("text"))
    label = F.when(F.size("topics") == 1, F.get("topics", F.lit(0)))
    told = rows.withColumn("topics", topics).select("message_id", "text", label.alias("label"), F.xxhash64("text").alias("draw"))
    told = staged(told, "demand-messages")
    # At most one row per topic: its text with the lowest hash is always learned from.
    firsts = {r["label"]: r["draw"] for r in told.where("label is not null").groupBy("label").agg(F.min("draw").alias("draw")).collect()}
    seen = sorted(firsts)
    told = told.withColumn("held_out", (F.pmod("draw", F.lit(5)) == 0) & ~F.col("draw").isin(list(firsts.values())))
    known = told.where("label is not null and not held_out").groupBy("text", "label").agg(F.log1p(F.count("*")).alias("weight"))
    known = staged(known, "demand-examples")
    result = ["message_id", "label", "held_out"]
    if len(seen) < 2:
        only = F.lit(seen[0] if seen else None).cast("string")
        return told.select(*result, only.alias("topic"), F.when(only.isNotNull(), 1.0).alias("confidence"))
    names = F.array(*map(F.lit, seen))
    model = _classifier().fit(known.withColumn("target", (F.array_position(names, F.col("label")) - 1).cast("double")))
    named = model.transform(told).withColumn("chances", vector_to_array("probability"))
    return named.select(*result, F.get(names, F.col("prediction").cast("int")).alias("topic"), F.array_max("chances").alias("confidence"))


def _classifier() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{M}\p{N}]+", gaps=False, toLowercase=False),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(numFeatures=WORD_FEATURES, binary=True, inputCol="words", outputCol="word_counts"),
        HashingTF(numFeatures=PAIR_FEATURES, binary=True, inputCol="pairs", outputCol="pair_counts"),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(labelCol="target", weightCol="weight", family="multinomial", regParam=0.001, maxIter=50, standardization=False),
    ])
