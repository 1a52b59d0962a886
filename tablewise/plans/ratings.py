"""Ratings: the feed's statistics, the current-rating merge, the factor model,
its validation, and filtered recommendations.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds
``profile_ratings.parquet``, ``rating_lines.parquet``, ``member_lines.parquet``
and ``match_requests.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.hashing import micros, millionths, uniform_bucket
from tablewise.operators import factors, recommend
from tablewise.operators.joins import spread_join
from tablewise.plans import members
from tablewise.session import report, run_dir, write_table
from tablewise.sources.lines import parse_rating_lines, write_parsed
from tablewise.sources.tables import read_table

BUCKET_SEED = 60
LINE_BUCKET_SEED = 61
ALS_SEED = 8
# Standard settings of the factor model: rank 8, 8 iterations, regularisation 0.1.
RANK = 8
ITERATIONS = 8
REG = 0.1
TRAIN_BUCKETS = 6
TOP_K = 10


def profile_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_ratings")


def bucketed(ratings: DataFrame, seed: int = BUCKET_SEED) -> DataFrame:
    """Rated rows with a bucket 1-10 from the row's own values, and train/validation split."""
    rows = ratings.where(F.col("rating").isNotNull())
    bucket = uniform_bucket(seed, 10, "user_id", "profile_id", millionths("rating"), micros("rated_at"))
    return rows.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") <= TRAIN_BUCKETS, F.lit("train")).otherwise(F.lit("validation"))
    )


def rating_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated row with its reproducible bucket and split."""
    return bucketed(profile_ratings(spark, tables_dir)).select(
        "user_id", "profile_id", "rating", "rated_at", "bucket", "split"
    )


def current_ratings(feed: DataFrame) -> DataFrame:
    """One row per (user_id, profile_id): the latest rating (ties: highest) and the event count.

    Rows without a rating or a time are ignored.  The merge is an aggregation
    of max(struct(time, rating)) and count, so it is associative and
    commutative: batches can be merged in any order or grouping.
    """
    rows = feed.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    return merge_current(rows.select("user_id", "profile_id", F.struct("rated_at", "rating").alias("_w"),
                                     F.lit(1).cast("bigint").alias("n_events")))


def merge_current(partials: DataFrame) -> DataFrame:
    """Combine partial states ``(user_id, profile_id, _w, n_events)`` into the current table."""
    merged = partials.groupBy("user_id", "profile_id").agg(
        F.max("_w").alias("_w"), F.sum("n_events").cast("bigint").alias("n_events")
    )
    return merged.select(
        "user_id", "profile_id", F.col("_w.rating").alias("rating"), F.col("_w.rated_at").alias("rated_at"), "n_events"
    )


def ratings_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the current-rating table (keyed on user_id, profile_id) and write it.

    Re-running on the same input writes the same table.
    """
    out = out_dir or run_dir(spark, "ratings_upsert")
    return write_table(current_ratings(profile_ratings(spark, tables_dir)), f"{out}/current")


def most_rated_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten profiles with the most ratings (ties: lower id), with their mean rating."""
    rows = profile_ratings(spark, tables_dir).where(F.col("rating").isNotNull())
    per = rows.groupBy("profile_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    top = per.orderBy(F.desc("n_ratings"), F.asc("profile_id")).limit(TOP_K)
    w = Window.orderBy(F.desc("n_ratings"), F.asc("profile_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "profile_id", "n_ratings", "avg_rating")


def profile_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-profile counts, distinct raters, rating range and first and last rating time.

    Two-level aggregation: rows are first reduced per (profile, rater) - so
    a heavily rated profile is spread over its raters - and then per
    profile, where distinct raters are the pairs with a rating.
    """
    rows = profile_ratings(spark, tables_dir)
    pairs = rows.groupBy("profile_id", "user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.sum("rating").alias("s"),
        F.min("rating").alias("lo"),
        F.max("rating").alias("hi"),
        F.min("rated_at").alias("first"),
        F.max("rated_at").alias("last"),
    )
    return pairs.groupBy("profile_id").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        F.count(F.when(F.col("n_ratings") > 0, F.lit(1))).alias("n_raters"),
        F.try_divide(F.sum("s"), F.sum("n_ratings").cast("double")).alias("avg_rating"),
        F.min("lo").alias("min_rating"),
        F.max("hi").alias("max_rating"),
        F.min("first").alias("first_rated_at"),
        F.max("last").alias("last_rated_at"),
    )


def rating_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per rating value (null its own group) with the share of all rows."""
    rows = profile_ratings(spark, tables_dir)
    counts = rows.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1))).collect()[0][0]
    return counts.withColumn("share", F.col("n") / F.lit(float(total)))


# ---------------------------------------------------------------------------
# Factor model


@dataclass
class Fitted:
    rows: DataFrame
    model: factors.FactorModel

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def validation(self) -> DataFrame:
        return self.rows.where(F.col("split") == "validation")


def fit_rating_model(rows: DataFrame, out_dir: str | None = None) -> Fitted:
    """Fit the factor model on the train rows; with ``out_dir`` the factors are saved there.

    The rated rows are not cached: each later use is a pruned Parquet scan
    plus a hash, cheaper at scale than holding most of the feed in memory.
    """
    model = factors.fit_factors(
        rows.where(F.col("split") == "train"), "user_id", "profile_id", "rating",
        rank=RANK, max_iter=ITERATIONS, reg=REG, seed=ALS_SEED, out_dir=out_dir,
    )
    return Fitted(rows, model)


def _fitted(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> Fitted:
    return fit_rating_model(bucketed(profile_ratings(spark, tables_dir)), out_dir)


def als_factor_fit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """User and profile factors of the model fitted on train ratings; the model is saved."""
    out = out_dir or run_dir(spark, "als_factor_fit")
    f = _fitted(spark, tables_dir, f"{out}/model")
    return factors.factor_table(f.model)


def validation_predictions(f: Fitted) -> DataFrame:
    return factors.score_rows(
        f.validation.select("user_id", "profile_id", "rating"), f.model, "user_id", "profile_id"
    )


def als_validation_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every validation rating whose rater and profile have factors, with its prediction."""
    return validation_predictions(_fitted(spark, tables_dir)).select("user_id", "profile_id", "rating", "prediction")


def validation_error(f: Fitted) -> DataFrame:
    """n_validation, n_scored, coverage, rmse over scored rows and over all validation rows.

    One pass: validation rows are left-joined to the factor tables, so rows
    with an unknown rater or profile count as unscored.
    """
    rows = factors.score_rows(
        f.validation.select("user_id", "profile_id", "rating"), f.model, "user_id", "profile_id", keep_unknown=True
    )
    err = F.col("rating") - F.col("prediction")
    totals = rows.agg(
        F.count(F.lit(1)).alias("n_validation"),
        F.count("prediction").alias("n_scored"),
        F.coalesce(F.sum(err * err), F.lit(0.0)).alias("_sse"),
    )
    return totals.select(
        "n_validation",
        "n_scored",
        F.try_divide(F.col("n_scored").cast("double"), F.col("n_validation").cast("double")).alias("coverage"),
        F.sqrt(F.try_divide(F.col("_sse"), F.col("n_scored").cast("double"))).alias("rmse"),
        F.sqrt(F.try_divide(F.col("_sse"), F.col("n_validation").cast("double"))).alias("rmse_all_rows"),
    )


# Rater activity bands: train ratings per rater, as [lower, upper) bounds.
ACTIVITY_BANDS = ((1, 5), (5, 20), (20, 100), (100, None))


def als_validation_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of the factor model per band of rater activity (train ratings per rater)."""
    f = _fitted(spark, tables_dir)
    activity = f.train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_train_n"))
    band = None
    for lo, hi in ACTIVITY_BANDS:
        label = f"{lo}+" if hi is None else f"{lo}-{hi - 1}"
        cond = F.col("_train_n") >= lo if hi is None else (F.col("_train_n") >= lo) & (F.col("_train_n") < hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    # Joined before the scoring, whose first join has the same key: scored rows are not shuffled once more.
    rows = f.validation.select("user_id", "profile_id", "rating").join(activity, "user_id")
    scored = factors.score_rows(rows, f.model, "user_id", "profile_id")
    err = F.col("rating") - F.col("prediction")
    return scored.groupBy(band.alias("activity_band")).agg(
        F.min("_train_n").cast("bigint").alias("min_train_ratings"),
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def als_validation_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of the factor model over scored rows, with coverage."""
    return validation_error(_fitted(spark, tables_dir))


def mean_baseline(rows: DataFrame) -> DataFrame:
    """Error of predicting the mean train rating for every validation row."""
    stats = rows.groupBy().agg(
        F.count(F.when(F.col("split") == "train", F.lit(1))).alias("n_train"),
        F.count(F.when(F.col("split") == "validation", F.lit(1))).alias("n_validation"),
        F.avg(F.when(F.col("split") == "train", F.col("rating"))).alias("train_mean"),
    ).collect()[0]
    mean = stats["train_mean"]
    val = rows.where(F.col("split") == "validation")
    err = F.col("rating") - F.lit(mean).cast("double")
    rmse = val.agg(F.sqrt(F.avg(err * err)).alias("rmse")).collect()[0]["rmse"]
    return rows.sparkSession.createDataFrame(
        [(stats["n_train"], stats["n_validation"], mean, rmse)],
        "n_train bigint, n_validation bigint, train_mean double, rmse double",
    )


def als_mean_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predict-the-train-mean error on validation ratings."""
    return mean_baseline(bucketed(profile_ratings(spark, tables_dir)))


SWEEP_RANKS = (4, 8, 16)


def als_rank_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE and coverage of the factor model for ranks 4, 8 and 16 (same split and seed)."""
    rows = bucketed(profile_ratings(spark, tables_dir))
    train = rows.where(F.col("split") == "train")
    out = []
    for rank in SWEEP_RANKS:
        model = factors.fit_factors(train, "user_id", "profile_id", "rating", rank=rank, max_iter=ITERATIONS,
                                    reg=REG, seed=ALS_SEED)
        err = validation_error(Fitted(rows, model)).collect()[0]
        out.append((rank, REG, err["rmse"], err["coverage"]))
    return spark.createDataFrame(out, "rank int, reg double, rmse double, coverage double")


# ---------------------------------------------------------------------------
# Recommendations


def recommend_for(f: Fitted, genders: DataFrame, member_id: int, wanted: str, k: int = TOP_K,
                  exclude: DataFrame | None = None) -> DataFrame:
    """``(rank, profile_id, score)`` for one request; ``exclude`` lists profile_ids to leave out."""
    spark = f.rows.sparkSession
    vector = recommend.user_vector(f.model.user_factors, member_id)
    if vector is None:
        return spark.createDataFrame([], "rank int, profile_id bigint, score double")
    eligible = members.eligible_members(genders, wanted)
    if exclude is not None:
        eligible = eligible.join(exclude.select("profile_id"), "profile_id", "left_anti")
    return recommend.recommend_one(vector, f.model.item_factors, eligible, k)


def recommend_for_member_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample request: ten best 'F' profiles for member 1 (rated profiles stay eligible)."""
    f = _fitted(spark, tables_dir)
    return recommend_for(f, members.latest_genders(spark, tables_dir), members.SAMPLE_REQUESTER, members.SAMPLE_WANTED)


def recommend_excluding_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like the sample request, without member 1 and every profile member 1 has rated."""
    f = _fitted(spark, tables_dir)
    me = members.SAMPLE_REQUESTER
    rated = profile_ratings(spark, tables_dir).where(F.col("user_id") == F.lit(me)).select("profile_id")
    excluded = rated.unionByName(spark.range(1).select(F.lit(me).cast("bigint").alias("profile_id")))
    return recommend_for(f, members.latest_genders(spark, tables_dir), me, members.SAMPLE_WANTED, exclude=excluded)


def match_recommender_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split, fit, validate and recommend ten profiles for the sample request.

    Reports train and validation counts and the validation RMSE and coverage,
    and writes the recommendations.
    """
    out = out_dir or run_dir(spark, "match_recommender_job")
    genders = members.latest_genders(spark, tables_dir)
    f = _fitted(spark, tables_dir, f"{out}/model")
    err = validation_error(f).collect()[0]
    counts = f.rows.groupBy("split").count().collect()
    report(spark, f"{out}/report", **{f"n_{r['split']}": r["count"] for r in counts},
           rmse=err["rmse"], coverage=err["coverage"])
    recs = recommend_for(f, genders, members.SAMPLE_REQUESTER, members.SAMPLE_WANTED)
    recs = recs.select(F.lit(members.SAMPLE_REQUESTER).cast("bigint").alias("requester_id"), "rank", "profile_id", "score")
    return write_table(recs, f"{out}/recommendations")


@dataclass
class BatchRecommendations:
    candidates: DataFrame
    lists: DataFrame


def batch_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> BatchRecommendations:
    """The ten best eligible profiles for every match request, and all eligible profiles with factors."""
    out = out_dir or run_dir(spark, "batch_match_recommendations")
    f = _fitted(spark, tables_dir)
    reqs = members.requests(spark, tables_dir).where(F.col("wanted").isNotNull())
    # A fit gives single-precision factors, so they travel as floats without loss.
    vector = F.col("factors").cast("array<float>").alias("factors")
    requesters = (
        reqs.select("member_id", "wanted").distinct()
        .join(f.model.user_factors.select(F.col("id").alias("member_id"), vector), "member_id")
    )
    wanted = reqs.select(F.col("wanted").alias("category")).distinct()
    genders = members.latest_genders(spark, tables_dir).select(
        F.col("member_id").alias("profile_id"), members.wanted_key("gender").alias("category")
    )
    genders = spread_join(genders, wanted, "category", "left_semi")
    candidates = genders.join(f.model.item_factors.select(F.col("id").alias("profile_id"), vector), "profile_id")
    top = recommend.recommend_batch(requesters, candidates, TOP_K)
    lists = reqs.select("request_id", "member_id", "wanted").join(top, ["member_id", "wanted"])
    return BatchRecommendations(candidates, write_table(lists, f"{out}/recommendations"))


def batch_match_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten best eligible profiles for every match request; writes the recommendations table."""
    return batch_recommendations(spark, tables_dir, out_dir).lists.select("request_id", "rank", "member_id", "profile_id", "score")


# ---------------------------------------------------------------------------
# Legacy text export


def parsed_rating_lines(spark: SparkSession, tables_dir: str):
    return parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))


def rating_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the ratings export that cannot be read, with the reason."""
    return parsed_rating_lines(spark, tables_dir).quarantine


def rating_lines_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ratings from the text export; unreadable lines are quarantined and counted."""
    out = out_dir or run_dir(spark, "rating_lines_ingest")
    rows, quarantine, _ = write_parsed(parsed_rating_lines(spark, tables_dir), f"{out}/lines")
    report(spark, f"{out}/report", valid=rows.count(), invalid=quarantine.count())
    return rows


def text_ratings_recommender_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The recommender end to end on the text exports, for member 1 wanting 'F'."""
    out = out_dir or run_dir(spark, "text_ratings_recommender_job")
    parsed = write_parsed(parsed_rating_lines(spark, tables_dir), f"{out}/lines")
    rows = parsed.rows.withColumn("bucket", uniform_bucket(LINE_BUCKET_SEED, 10, "line_no")).withColumn(
        "split", F.when(F.col("bucket") <= TRAIN_BUCKETS, F.lit("train")).otherwise(F.lit("validation"))
    )
    f = fit_rating_model(rows)
    err = validation_error(f).collect()[0]
    counts = f.rows.groupBy("split").count().collect()
    report(spark, f"{out}/report", **{f"n_{r['split']}": r["count"] for r in counts},
           rmse=err["rmse"], coverage=err["coverage"])
    genders = members.latest_genders(spark, tables_dir)
    recs = recommend_for(f, genders, members.SAMPLE_REQUESTER, members.SAMPLE_WANTED)
    return write_table(recs, f"{out}/recommendations")
