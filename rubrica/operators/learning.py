"""Learning from the ratings and texts, written as Spark aggregations and joins.

* ``naive_bayes``: multinomial naive Bayes over word and word-pair tokens, with
  k-fold scoring: each labelled row is scored by a model built from the other
  folds (class-token counts minus the row's fold), unlabelled rows by the model
  built from all labelled rows. Tokens are hashed into FEATURES numbers, so the
  model has a fixed size: its counts (one row per number, one column per class and
  fold) are added up before they are shuffled and sent to the documents, which are
  scored where they lie.
* ``dawid_skene``: joint estimate of each teacher's sensitivity / specificity
  and each item's probability of a true positive label, alternating two
  aggregations; the lineage is cut with ``checkpoint()`` every iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubrica.operators.joins import broadcast_if_small
from rubrica.session import work_dir

FOLDS = 5
ALPHA = 1.0
FEATURES = 1 << 17


def words(text: Column) -> Column:
    """Lower-case words of a text (empty array for null)."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(?U)[\p{L}\p{N}]+"), 0)


def tokens(word_list: Column) -> Column:
    """Words plus adjacent word pairs, from a column that already holds the word list."""
    n = F.size(word_list)
    pairs = F.zip_with(F.slice(word_list, 1, F.greatest(n - 1, F.lit(0))), F.slice(word_list, 2, n),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(word_list, pairs)


def fold_of(key: Column, folds: int = FOLDS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(folds)).cast("int")


def naive_bayes(docs: DataFrame, labels: list[str], folds: int = FOLDS, alpha: float = ALPHA) -> DataFrame:
    """Score every document; ``docs`` has (doc_id, text, label, fold), label null when unknown.

    Returns (doc_id, label, fold, predicted, confidence). ``fold`` of an
    unlabelled row is ignored: it is scored by the model of all labelled rows.
    """
    k = len(labels)
    labelled = F.col("label").isNotNull()
    model = F.when(labelled, F.col("fold")).otherwise(F.lit(folds))
    bag = (docs.select("doc_id", "label", model.alias("model"), words(F.col("text")).alias("_words"))
           .select("doc_id", "label", "model", F.explode(tokens(F.col("_words"))).alias("token"))
           .withColumn("token", F.pmod(F.xxhash64("token"), F.lit(FEATURES)).cast("int")))

    def cnt(i, f=None):
        cond = F.col("label") == labels[i]
        if f is not None:
            cond = cond & (F.col("model") == f)
        return F.count_if(cond)

    per_token = [cnt(i).alias(f"c{i}") for i in range(k)]
    per_token += [cnt(i, f).alias(f"c{i}_{f}") for i in range(k) for f in range(folds)]
    work_dir(docs.sparkSession)
    token_stats = bag.where(labelled).groupBy("token").agg(*per_token).checkpoint(eager=True)

    class_totals = token_stats.agg(*[F.sum(c).alias(c) for c in token_stats.columns if c != "token"])
    doc_counts = docs.where(labelled).groupBy().agg(
        *[F.count(F.when(F.col("label") == labels[i], 1)).alias(f"d{i}") for i in range(k)],
        *[F.count(F.when((F.col("label") == labels[i]) & (F.col("fold") == f), 1)).alias(f"d{i}_{f}")
          for i in range(k) for f in range(folds)])
    vocab = token_stats.count()
    totals = class_totals.first().asDict()
    ndocs = doc_counts.first().asDict()

    def model_value(prefix, i, table):
        """A per-class count of the model used for the row: all labelled rows minus its fold."""
        whole = F.lit(float(table[f"{prefix}{i}"] or 0))
        minus = F.lit(0.0)
        for f in range(folds):
            minus = F.when(F.col("model") == f, F.lit(float(table[f"{prefix}{i}_{f}"] or 0))).otherwise(minus)
        return whole - minus

    # FEATURES rows of at most a few dozen counts.
    scored = bag.join(F.broadcast(token_stats), "token", "left")
    loglik = []
    for i in range(k):
        c_all = F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("double")
        c_fold = F.lit(0.0)
        for f in range(folds):
            c_fold = F.when(F.col("model") == f, F.coalesce(F.col(f"c{i}_{f}"), F.lit(0)).cast("double")) \
                .otherwise(c_fold)
        denom = model_value("c", i, totals) + F.lit(alpha * max(vocab, 1))
        loglik.append(F.sum(F.log((c_all - c_fold + F.lit(alpha)) / denom)).alias(f"ll{i}"))
    sums = scored.groupBy("doc_id").agg(*loglik)
    out = docs.select("doc_id", "label", "fold", model.alias("model")).join(sums, "doc_id", "left")
    doc_model = [model_value("d", i, ndocs) for i in range(k)]
    total_model = doc_model[0]
    for value in doc_model[1:]:
        total_model = total_model + value
    scores = [F.log((doc_model[i] + F.lit(1.0)) / (total_model + F.lit(float(k))))
              + F.coalesce(F.col(f"ll{i}"), F.lit(0.0)) for i in range(k)]
    best = F.greatest(*scores)
    norm = F.log(sum((F.exp(s - best) for s in scores), F.lit(0.0)))
    pick = F.lit(labels[k - 1])
    for i in range(k - 2, -1, -1):
        pick = F.when(scores[i] == best, F.lit(labels[i])).otherwise(pick)
    return out.select("doc_id", "label", "fold", pick.alias("predicted"),
                      F.exp(-norm).alias("confidence"))


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Share of labelled rows whose held-out prediction equals the label, overall and per fold."""
    labelled = scored.where(F.col("label").isNotNull())
    hit = (F.col("predicted") == F.col("label")).cast("double")
    per_fold = labelled.groupBy(F.col("fold").cast("string").alias("fold")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy"))
    overall = labelled.agg(F.lit("all").alias("fold"), F.count(F.lit(1)).alias("rows"), F.avg(hit).alias("accuracy"))
    return overall.unionByName(per_fold)


def dawid_skene(ratings: DataFrame, iterations: int = 10, smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Binary Dawid-Skene EM over (item_key, teacher_name, value in {0, 1}).

    Returns (teachers, items): per teacher the sensitivity P(says 1 | true 1),
    specificity P(says 0 | true 0) and rated items; per item the posterior
    probability that its true label is 1. Starts from each item's mean rating.
    """
    work_dir(ratings.sparkSession)
    r = ratings.select("item_key", "teacher_name", F.col("value").cast("double").alias("v")).checkpoint(eager=True)
    items = r.groupBy("item_key").agg(F.avg("v").alias("q"))
    teachers = None
    for _ in range(iterations):
        joined = r.join(items, "item_key")
        teachers = joined.groupBy("teacher_name").agg(
            F.count(F.lit(1)).alias("items"),
            ((F.sum(F.col("q") * F.col("v")) + F.lit(smoothing))
             / (F.sum("q") + F.lit(2 * smoothing))).alias("sensitivity"),
            ((F.sum((1 - F.col("q")) * (1 - F.col("v"))) + F.lit(smoothing))
             / (F.sum(1 - F.col("q")) + F.lit(2 * smoothing))).alias("specificity"))
        prior = items.agg((F.sum("q") + F.lit(smoothing)) / (F.count(F.lit(1)) + F.lit(2 * smoothing))).scalar()
        teachers = teachers.checkpoint(eager=True)
        weights = broadcast_if_small(teachers)
        evidence = r.join(weights, "teacher_name").select(
            "item_key",
            F.when(F.col("v") >= 0.5, F.log(F.col("sensitivity") / (1 - F.col("specificity"))))
            .otherwise(F.log((1 - F.col("sensitivity")) / F.col("specificity"))).alias("e"))
        items = (evidence.groupBy("item_key").agg(F.sum("e").alias("e"))
                 .select("item_key", (1 / (1 + F.exp(-(F.log(prior / (1 - prior)) + F.col("e"))))).alias("q"))
                 .checkpoint(eager=True))
    return teachers, items
