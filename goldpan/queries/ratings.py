"""Rating queries: means, similarities and neighbourhood-based predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from goldpan.jobs.predictions import PREDICTORS, TrainingSet, run_blend, run_predictions
from goldpan.jobs.ratings import SimilarItemLists, store_encoded_ratings
from goldpan.jobs.serving import SimilarityCache
from goldpan.operators.ratings import ITEM, PAIR_KEY, SIDES, USER, matrix
from goldpan.operators.ratings.encoding import id_dictionary
from goldpan.operators.ratings.evaluation import (
    error_band_counts,
    error_histogram,
    summarize_errors,
    join_ground_truth,
    rmse,
)
from goldpan.operators.ratings.matrix import RatingMatrix
from goldpan.operators.ratings.means import MeanModel, compute_entity_means, global_mean
from goldpan.operators.ratings.neighborhood import NeighborhoodModel
from goldpan.operators.ratings.similarity import Similarity
from goldpan.operators.ratings.validation import classify_cold_start
from goldpan.operators.tabular import union_with_label
from goldpan.plans.parallelism import map_concurrently
from goldpan.plans.workspace import materialize, new_scratch_path, shuffle_cleanup
from goldpan.queries.inputs import (
    load_feed_ratings,
    load_test_ratings,
    export_rating_files,
    load_training_ratings,
)
from goldpan.sources.readers import read_predictions
from goldpan.sources.tables import PAIR_TABLE_OPTIONS, load_table, save_table
from goldpan.sources.writers import write_predictions
from goldpan.streaming.job import StreamJob
from goldpan.streaming.ratings import (
    DailyPredictionError,
    ItemMeans,
    RatingMatrixUpsert,
    RatingPredictions,
)
from goldpan.streaming.replay import replay

NEIGHBORHOOD_SIZES = [1, 5, 10, 20, 50, 10_000]


def rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global, per-user and per-item mean training ratings."""
    train = load_training_ratings(spark, data_dir)
    overall = global_mean(train).select(lit("").alias("id"), "*")
    return union_with_label(
        "scope",
        {
            "global": overall,
            **{side: compute_entity_means(train, by) for by, side in SIDES.items()},
        },
    )


def rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse rating vector for each user and each item."""
    entries = matrix.build_matrix_entries(load_training_ratings(spark, data_dir))
    return union_with_label(
        "side", {side: matrix.rating_vectors(entries, by) for by, side in SIDES.items()}
    )


def rating_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense index to every user and item in the training and test sets."""
    train = load_training_ratings(spark, data_dir)
    test = load_test_ratings(spark, data_dir)
    dictionaries = map_concurrently(spark, partial(id_dictionary, train, test), SIDES)
    return union_with_label("side", dict(zip(SIDES.values(), dictionaries))).select(
        "side", "id", "idx", "in_train", "in_test"
    )


def encoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training and test ratings with integer ids and store them with their id dictionaries."""
    train = load_training_ratings(spark, data_dir)
    test = load_test_ratings(spark, data_dir)
    return store_encoded_ratings(train, test, new_scratch_path(spark, "encoded"))


def cold_start_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test pair's cold-start status and its counts of candidate user and item neighbours."""
    return classify_cold_start(
        load_test_ratings(spark, data_dir), load_training_ratings(spark, data_dir)
    )


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings with the mean baseline, the fallback for cold starts and pairs without neighbours."""
    scored = MeanModel.fit(load_training_ratings(spark, data_dir)).predict(
        load_test_ratings(spark, data_dir)
    )
    return scored.select(*PAIR_KEY, "rating", "basis", "prediction")


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity of every item pair with at least one rater in common."""
    return Similarity(_matrix(spark, data_dir), ITEM).pairs()


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity of every user pair with at least two co-rated items."""
    return Similarity(_matrix(spark, data_dir), USER).pairs(min_common=2)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with a similarity of at least 0.5. Candidate pruning cuts the cost and happens to miss no pairs."""
    return Similarity(_matrix(spark, data_dir), USER).pairs_above(0.5).drop("dot")


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar items for each item, for use in related-item lists."""
    return Similarity(_matrix(spark, data_dir), ITEM).most_similar(10)


def item_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out rating with item-based collaborative filtering."""
    train_path, test_path = export_rating_files(spark, data_dir)
    return run_predictions(
        spark,
        "item",
        train_path,
        test_path,
        new_scratch_path(spark, "predictions"),
        multiline=True,
    ).scored


def user_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out rating with user-based collaborative filtering."""
    train_path, test_path = export_rating_files(spark, data_dir)
    return run_predictions(
        spark,
        "user",
        train_path,
        test_path,
        new_scratch_path(spark, "predictions"),
        multiline=True,
    ).scored


def blended_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out rating with the item-based, user-based and latent factor models and their learned blend."""
    output_paths = new_scratch_path(spark, "predictions"), new_scratch_path(
        spark, "weights"
    )
    return run_blend(
        spark, *export_rating_files(spark, data_dir), *output_paths, multiline=True
    ).scored


def cached_similarity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed event's user-based prediction, with counts of similarities required and cached on earlier days."""
    cache = SimilarityCache(
        spark, new_scratch_path(spark, "similarity-cache"), _matrix(spark, data_dir)
    )
    cache.serve_by_days(load_feed_ratings(spark, data_dir), batches=3)
    return cache.predictions()


def approx_user_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the user-based predictions, for data where popular items make the exact job too expensive."""
    pairs = load_test_ratings(spark, data_dir).select(*PAIR_KEY).distinct()
    estimates = NeighborhoodModel(_matrix(spark, data_dir), USER).estimate(
        pairs, neglected=0.15
    )
    return estimates.selectExpr(*PAIR_KEY, "prediction AS estimate")


def prediction_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return only the distinct item and user similarities required by the held-out predictions."""
    with shuffle_cleanup(spark):
        ratings = _matrix(spark, data_dir)
        test = load_test_ratings(spark, data_dir)
        required_similarities = map_concurrently(
            spark, lambda by: Similarity(ratings, by).needed_for(test), SIDES
        )
        combined = union_with_label(
            "side", dict(zip(SIDES.values(), required_similarities))
        )
        return save_table(
            combined, new_scratch_path(spark, "similarities"), **PAIR_TABLE_OPTIONS
        )


def prediction_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked neighbours and weights used in each item-based prediction."""
    return _build_item_model(spark, data_dir).explain(
        load_test_ratings(spark, data_dir)
    )


def item_cf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated items per user, based on similarity to the items they rated."""
    return _build_item_model(spark, data_dir).recommend(n=10, links=20)


def cf_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item-based predictions per error band, separately for those with and without neighbours."""
    return error_histogram(
        _build_item_model(spark, data_dir).predict(load_test_ratings(spark, data_dir)),
        "has_neighbors",
    )


def cf_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the held-out error of the item-based model, the user-based model and the two mean baselines."""
    ratings = _matrix(spark, data_dir)
    test = load_test_ratings(spark, data_dir)
    item_cf, user_cf = map_concurrently(
        spark, lambda by: NeighborhoodModel(ratings, by).predict(test), [ITEM, USER]
    )
    predictions_by_model = {
        "item_cf": item_cf,
        "user_cf": user_cf,
        "baseline": ratings.means.predict(test),
        "global_mean": test.withColumn("prediction", lit(ratings.means.global_mean)),
    }
    return union_with_label(
        "model",
        {name: summarize_errors(df) for name, df in predictions_by_model.items()},
    )


def prediction_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report RMSE and error bands from the prediction files of the item-based, user-based and latent factor models."""
    train = TrainingSet(
        materialize(matrix.build_matrix_entries(load_training_ratings(spark, data_dir)))
    )
    test = load_test_ratings(spark, data_dir)

    def evaluate_model(model_name: str) -> DataFrame:
        write_predictions(
            PREDICTORS[model_name](train, test),
            path := new_scratch_path(spark, "predictions"),
        )
        scored = join_ground_truth(test, read_predictions(spark, path, multiline=True))
        return scored.agg(
            count("*").alias("n"), rmse().alias("rmse"), *error_band_counts()
        )

    return union_with_label(
        "model",
        dict(zip(PREDICTORS, map_concurrently(spark, evaluate_model, PREDICTORS))),
    )


def neighborhood_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-based model's held-out RMSE for several neighbourhood sizes, ranking neighbours only once."""
    scored = _build_item_model(spark, data_dir).predict_for_sizes(
        load_test_ratings(spark, data_dir), NEIGHBORHOOD_SIZES
    )
    metrics = scored.groupBy("k").agg(
        count("*").alias("n"), count_if("is_cut").alias("n_cut"), rmse().alias("rmse")
    )
    return (
        spark.tvf.explode(lit(NEIGHBORHOOD_SIZES))
        .toDF("k")
        .join(metrics, "k", "left")
        .fillna(0, ["n", "n_cut"])
    )


def similar_items_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored similar-item lists from the rating feed and return them with each entry's previous rank."""
    item_lists = SimilarItemLists(spark, new_scratch_path(spark, "similar-items"))
    item_lists.initialize(load_training_ratings(spark, data_dir))
    item_lists.refresh(load_feed_ratings(spark, data_dir))
    return item_lists.compared_with(0)


def rating_matrix_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new, updated, late and redelivered ratings into the stored rating matrix."""
    job = RatingMatrixUpsert(spark, new_scratch_path(spark, "matrix"))
    job.initialize(load_training_ratings(spark, data_dir))
    return _replay_rating_feed(job, data_dir)


def stream_item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean rating from the feed, using the latest rating per user and item."""
    return _replay_rating_feed(
        ItemMeans(spark, new_scratch_path(spark, "item-means")), data_dir
    )


def stream_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each streamed rating with the item-based model fitted on the training set."""
    return _replay_rating_feed(
        RatingPredictions(
            spark, new_scratch_path(spark, "scores"), _build_item_model(spark, data_dir)
        ),
        data_dir,
    )


def stream_daily_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean baseline's daily RMSE and error bands on the rating stream, excluding late events."""
    model = MeanModel.fit(load_training_ratings(spark, data_dir))
    return _replay_rating_feed(
        DailyPredictionError(spark, new_scratch_path(spark, "daily-error"), model),
        data_dir,
    )


def _matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    return RatingMatrix(load_training_ratings(spark, data_dir))


def _build_item_model(spark: SparkSession, data_dir: str) -> NeighborhoodModel:
    return NeighborhoodModel(_matrix(spark, data_dir), ITEM)


def _replay_rating_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(
        load_table(job.spark, data_dir, "rating_feed"), job, clock="logged_at"
    )
