"""Learned spam scores from moderators' spam and not-spam decisions.

Moderators' ``isspam`` and ``isham`` commands are labels: the latest such
command on a record (by ``seq``) says whether its content is spam. A
logistic regression over hashed word and word-pair features of the title
and body, plus link count and length, trained with Spark ML, then scores
every record. The predicted
score is scaled so that a record reaches its type's spam threshold exactly
when the model gives it a spam probability of at least one half.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.sources.tables import KEY

NUM_FEATURES = 1 << 16
LABEL_COMMANDS = {"isspam": 1.0, "isham": 0.0}


def labels(commands: DataFrame) -> DataFrame:
    """``item_type, id, label`` from each record's latest isspam/isham command."""
    marked = commands.where(F.col("command").isin(*LABEL_COMMANDS)).withColumn(
        "label", F.when(F.col("command") == "isspam", F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return marked.groupBy(*KEY).agg(F.max_by("label", "seq").alias("label"))


def _text(df: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("body"), F.lit("")))
    links = F.size(F.split(F.lower(text), "https?://")) - 1
    return df.withColumns(
        {
            "_text": text,
            "_links": links.cast("double"),
            "_len": F.log1p(F.length(text).cast("double")),
        }
    )


# Strong enough that labels carrying little signal give a model near the
# label prior rather than one fitted to noise.
REG_PARAM = 0.3


def pipeline(reg: float = REG_PARAM, max_iter: int = 50) -> Pipeline:
    """Tokens and word pairs, hashed into one TF-IDF space, plus link and length signals."""
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern="\\W+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="_words", outputCol="_bigrams")
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="_tf", outputCol="_idf", minDocFreq=2)
    terms = SQLTransformer(statement="SELECT *, concat(_words, _bigrams) AS _terms FROM __THIS__")
    features = VectorAssembler(inputCols=["_idf", "_links", "_len"], outputCol="features")
    lr = LogisticRegression(regParam=reg, maxIter=max_iter, labelCol="label", featuresCol="features")
    return Pipeline(stages=[words, bigrams, terms, tf, idf, features, lr])


def fit(recs: DataFrame, commands: DataFrame) -> PipelineModel:
    """Train on the records that carry a label."""
    return pipeline().fit(_text(recs.join(labels(commands), KEY)))


def score(model: PipelineModel, recs: DataFrame) -> DataFrame:
    """``spam_probability`` and ``predicted_spam_score`` for every record.

    ``recs`` carries ``t_spam``; the predicted score is ``2 * p * t_spam``.
    """
    scored = model.transform(_text(recs))
    p = vector_to_array("probability")[1]
    return scored.withColumns(
        {"spam_probability": p, "predicted_spam_score": 2.0 * p * F.col("t_spam")}
    ).drop(*[c for c in scored.columns if c.startswith("_")], "features", "rawPrediction", "probability", "prediction")
