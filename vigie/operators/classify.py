"""The n-gram TF-IDF logistic-regression sentiment classifier, and its evaluation.

The fitted pipeline starts from ``clean_text`` (see ``clean_corpus``) so that
training, batch scoring and stream scoring share one cleaning rule.
Vocabulary and weight reports are computed with DataFrame operations and
compare terms by text, never by vector position.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, CountVectorizerModel, NGram, RegexTokenizer, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigie.functions.common import explode_rows, let
from vigie.functions.sentiment import sentiment_label01
from vigie.functions.text import clean_post_text
from vigie.sources.tables import stored, temporary_tables

# Model settings: vocabulary caps per block, minimum document frequency,
# iterations and L2 strength of the logistic regression.
BLOCKS = (("unigram", "tokens", 100_000), ("bigram", "bigrams", 100_000), ("trigram", "trigrams", 50_000))
MIN_DF = 3
MAX_ITER = 150
REG_PARAM = 1e-4
SPLIT_SEED = 42
TRAIN_SHARE = 0.8
AUC_GATE = 0.70


def prepare(posts: DataFrame) -> DataFrame:
    """Add ``label`` (1.0 for sentiment 4, else 0.0) and ``clean_text``."""
    out = posts.withColumn("clean_text", clean_post_text(F.col("text")))
    if "sentiment" in posts.columns:
        out = out.withColumn("label", sentiment_label01(F.col("sentiment")))
    return out


def text_stages() -> list:
    return [
        RegexTokenizer(inputCol="clean_text", outputCol="raw_tokens", pattern="\\W+", gaps=True, minTokenLength=1),
        StopWordsRemover(inputCol="raw_tokens", outputCol="tokens"),
        NGram(n=2, inputCol="tokens", outputCol="bigrams"),
        NGram(n=3, inputCol="tokens", outputCol="trigrams"),
    ]


def tokenize(cleaned: DataFrame) -> DataFrame:
    """Tokens (stop words removed), bigrams and trigrams of ``clean_text``."""
    return PipelineModel(stages=text_stages()).transform(cleaned)


def split_part(df: DataFrame, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> Column:
    """'train' or 'test' from a seeded hash of the row's own values: stable under repartitioning."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(1_000_000))
    return F.when(h < int(share * 1_000_000), F.lit("train")).otherwise(F.lit("test"))


def split_train_test(df: DataFrame, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> DataFrame:
    return df.withColumn("part", split_part(df, seed, share))


def build_pipeline() -> Pipeline:
    """The full 12-stage pipeline: tokenize, stop words, 2- and 3-grams, 3 vocabularies, 3 IDFs, assemble, classify."""
    stages = text_stages()
    tfidf = []
    for name, col, cap in BLOCKS:
        stages.append(CountVectorizer(inputCol=col, outputCol=f"{name}_tf", vocabSize=cap, minDF=MIN_DF))
        tfidf.append(IDF(inputCol=f"{name}_tf", outputCol=f"{name}_tfidf"))
    stages += tfidf
    stages.append(VectorAssembler(inputCols=[f"{n}_tfidf" for n, _, _ in BLOCKS], outputCol="features"))
    stages.append(classifier())
    return Pipeline(stages=stages)


def classifier() -> LogisticRegression:
    return LogisticRegression(maxIter=MAX_ITER, regParam=REG_PARAM, elasticNetParam=0.0,
                              featuresCol="features", labelCol="label")


ROWS_PER_PARTITION = 100_000


def _sized_for_iterations(features: DataFrame, rows: int) -> DataFrame:
    """Coalesce to about ROWS_PER_PARTITION rows per task for the classifier's iterations.

    Every iteration is one distributed pass; on a small training set the per-task
    overhead of many near-empty partitions dominates, while a large set keeps
    all of its partitions.
    """
    target = max(1, math.ceil(rows / ROWS_PER_PARTITION))
    current = features.rdd.getNumPartitions()
    return features.coalesce(target) if target < current else features


def _term_totals(tokenized: DataFrame, block: str, col: str) -> DataFrame:
    """``block, term, df, total_count`` of all terms of a column; a term counts for ``df`` where it first stands in a row."""
    each = tokenized.select(col, F.posexplode(col).alias("at", "term"))
    first = F.array_position(F.col(col), F.col("term")) == F.col("at") + 1
    totals = each.select("term", first.alias("first")).groupBy("term").agg(
        F.count_if("first").alias("df"), F.count(F.lit(1)).alias("total_count")
    )
    return totals.where(F.col("df") >= MIN_DF).select(F.lit(block).alias("block"), "term", "df", "total_count")


def train(train_rows: DataFrame) -> PipelineModel:
    """Fit every stage on the training rows only; a block whose vocabulary is empty is left out.

    The terms are chosen in Spark, so that the driver gets no more of them than the vocabularies hold.
    Only what later passes read is kept: the tokens for the vocabularies, the counted
    terms for the IDFs, then the features.  Spark sends the schema of its rows and the steps
    that lead to them along with every iteration.  So the features are stored as files,
    without the description of each term that the earlier stages put in the schema.
    """
    split, ngrams = text_stages()[:2], text_stages()[2:]
    tokens = PipelineModel(stages=split).transform(train_rows).select("label", "tokens").persist(StorageLevel.MEMORY_AND_DISK)
    counted = None
    with temporary_tables(train_rows.sparkSession):
        try:
            terms = PipelineModel(stages=ngrams).transform(tokens)
            vocabularies = {}
            for name, col, cap in BLOCKS:
                kept = capped_vocabularies(stored(_term_totals(terms, name, col), "model/terms"), MIN_DF, {name: cap})
                found = sorted((-r["total_count"], r["term"]) for r in kept.select("term", "total_count").collect())
                if found:
                    vocabularies[name] = CountVectorizerModel.from_vocabulary([t for _, t in found], col, f"{name}_tf")
            if not vocabularies:
                raise ValueError("no vocabulary term reaches the minimum document frequency")
            counting = PipelineModel(stages=[*vocabularies.values()])
            counted = counting.transform(terms).select("label", *[f"{name}_tf" for name in vocabularies])
            counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
            rows = counted.count()
            tokens.unpersist()
            weights = [IDF(inputCol=f"{name}_tf", outputCol=f"{name}_tfidf").fit(counted) for name in vocabularies]
            assembler = VectorAssembler(inputCols=[f"{name}_tfidf" for name in vocabularies], outputCol="features")
            features = assembler.transform(PipelineModel(stages=weights).transform(counted)).select("label", "features")
            features = stored(features.withMetadata("features", {}), "model/features")
        finally:
            tokens.unpersist()
            if counted is not None:
                counted.unpersist()
        model = classifier().fit(_sized_for_iterations(features, rows))
    return PipelineModel(stages=[*text_stages(), *vocabularies.values(), *weights, assembler, model])


def score(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Add ``probability`` (of class 1.0) and ``prediction`` (1.0 above 0.5)."""
    scored = model.transform(prepared)
    keep = [c for c in prepared.columns]
    return scored.select(*keep, vector_to_array("probability")[1].alias("p1")).withColumn(
        "prediction", F.when(F.col("p1") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    ).withColumnRenamed("p1", "probability")


def roc_auc(predictions: DataFrame, score_col: str = "probability", label_col: str = "label") -> float:
    """Exact area under the ROC curve (ties count half), from Spark's distributed sort."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                              metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(predictions.select(F.col(score_col).cast("double"), F.col(label_col).cast("double")))


def auc_gate(predictions: DataFrame, gate: float = AUC_GATE) -> DataFrame:
    auc = roc_auc(predictions)
    counts = predictions.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("label") == 1.0).alias("positives"))
    value = F.lit(auc if not math.isnan(auc) else None).cast("double")
    return counts.select("test_rows", "positives", value.alias("auc"), (value > gate).alias("passed"))


def classification_metrics(predictions: DataFrame, classes=(0.0, 1.0)) -> DataFrame:
    """Accuracy and support-weighted F1, precision and recall, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("hit")]
    for i, c in enumerate(classes):
        aggs += [
            F.count_if((F.col("label") == c) & (F.col("prediction") == c)).alias(f"tp{i}"),
            F.count_if(F.col("prediction") == c).alias(f"pp{i}"),
            F.count_if(F.col("label") == c).alias(f"lp{i}"),
        ]
    a = predictions.agg(*aggs)

    def ratio(x: Column, y: Column) -> Column:
        return F.when(y > 0, x / y).otherwise(F.lit(0.0))

    prec = [ratio(F.col(f"tp{i}"), F.col(f"pp{i}")) for i in range(len(classes))]
    rec = [ratio(F.col(f"tp{i}"), F.col(f"lp{i}")) for i in range(len(classes))]
    f1 = [F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)) for p, r in zip(prec, rec)]

    def weighted(ms: list[Column]) -> Column:
        total = sum((F.col(f"lp{i}") * m for i, m in enumerate(ms)), F.lit(0.0))
        return ratio(total, F.col("n"))

    return a.select(
        ratio(F.col("hit"), F.col("n")).alias("accuracy"),
        weighted(f1).alias("f1"),
        weighted(prec).alias("weighted_precision"),
        weighted(rec).alias("weighted_recall"),
    )


def confusion_matrix(predictions: DataFrame, classes=(0.0, 1.0)) -> DataFrame:
    """Label by prediction counts with every class present as a row and a column."""
    spark = predictions.sparkSession
    labels = spark.createDataFrame([(float(c),) for c in classes], "label double")
    counts = predictions.groupBy(F.col("label").cast("double").alias("label")).agg(
        *[F.count_if(F.col("prediction") == c).alias(f"pred_{int(c)}") for c in classes]
    )
    return labels.join(counts, "label", "left").select(
        "label", *[F.coalesce(F.col(f"pred_{int(c)}"), F.lit(0)).cast("bigint").alias(f"pred_{int(c)}") for c in classes]
    )


def _term_counts(terms: Column) -> Column:
    """Distinct terms of an array with their occurrences in it, from the lengths of its runs once sorted."""
    def runs(ordered: Column) -> Column:
        starts = F.transform(ordered, lambda t, i: F.when((i == 0) | (t != F.get(ordered, i - 1)), i))
        return let(F.array_compact(starts), lambda at: F.transform(at, lambda start, k: F.struct(
            F.get(ordered, start).alias("term"), (F.coalesce(F.get(at, k + 1), F.size(ordered)) - start).alias("tf"),
        )))

    return let(F.array_sort(terms), runs)


def document_terms(tokenized: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (row, block, distinct term) with the term's count in that row."""
    blocks = F.array(*[
        F.struct(F.lit(name).alias("block"), _term_counts(F.col(col)).alias("terms")) for name, col, _ in BLOCKS
    ])
    per_block = explode_rows(tokenized, keep, blocks, "b").select(*keep, "b.block", F.col("b.terms").alias("terms"))
    return explode_rows(per_block, [*keep, "block"], F.col("terms"), "t").select(
        *keep, "block", "t.term", F.col("t.tf").cast("bigint").alias("tf")
    )


def fit_vocabularies(terms: DataFrame, min_df: int = MIN_DF, caps: dict[str, int] | None = None) -> DataFrame:
    """Of the ``document_terms`` of a corpus, per block: those in at least ``min_df`` documents, capped by largest total count."""
    stats = terms.groupBy("block", "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total_count"))
    return capped_vocabularies(stats, min_df, caps)


def capped_vocabularies(stats: DataFrame, min_df: int = MIN_DF, caps: dict[str, int] | None = None) -> DataFrame:
    """The vocabularies from each term's ``df`` and ``total_count``.

    The cap is applied without sorting the vocabulary: a small histogram of total
    counts gives each block's cutoff count, every term above it is kept, and only
    the terms tied at the cutoff are ordered (by term) to fill the remaining places.
    """
    caps = caps or {name: cap for name, _, cap in BLOCKS}
    cap_col = F.coalesce(*[F.when(F.col("block") == b, F.lit(c)) for b, c in caps.items()])
    kept = stats.filter(F.col("df") >= min_df)
    hist = kept.groupBy("block", "total_count").agg(F.count(F.lit(1)).alias("_terms"))
    above = Window.partitionBy("block").orderBy(F.desc("total_count")).rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.select(
        "block", "total_count", "_terms", F.coalesce(F.sum("_terms").over(above), F.lit(0)).alias("_before")
    ).withColumn("_cap", cap_col)
    # The cutoff is the count at which the cap is reached; blocks under their cap keep everything.
    cut = cum.filter((F.col("_before") < F.col("_cap")) & (F.col("_before") + F.col("_terms") >= F.col("_cap"))).select(
        "block", F.col("total_count").alias("_cut"), (F.col("_cap") - F.col("_before")).alias("_room")
    )
    marked = kept.join(F.broadcast(cut), "block", "left")
    clear = marked.filter(F.col("_cut").isNull() | (F.col("total_count") > F.col("_cut")))
    tied = marked.filter(F.col("total_count") == F.col("_cut"))
    tie_rank = F.row_number().over(Window.partitionBy("block").orderBy("term"))
    filled = tied.withColumn("_r", tie_rank).filter(F.col("_r") <= F.col("_room"))
    cols = ["block", "term", "df", F.col("total_count").cast("bigint").alias("total_count")]
    return clear.select(*cols).unionByName(filled.select(*cols))


def numbered_documents(rows: DataFrame) -> DataFrame:
    """Rows that share a ``tweet_id`` told apart by ``doc_seq``, in the order of their other columns."""
    order = [F.col(c) for c in rows.columns if c != "tweet_id"]
    return rows.withColumn("doc_seq", F.row_number().over(Window.partitionBy("tweet_id").orderBy(*order)).cast("int"))


def tfidf_weights(terms: DataFrame, vocab: DataFrame, n_docs: Column) -> DataFrame:
    """tf and ``tf * ln((N + 1) / (df + 1))`` of each vocabulary term in ``document_terms``."""
    joined = terms.join(vocab.select("block", "term", "df"), ["block", "term"])
    return joined.select(
        "tweet_id", "doc_seq", "block", "term", "tf",
        (F.col("tf") * F.log((n_docs + 1) / (F.col("df") + 1))).alias("weight"),
    )
