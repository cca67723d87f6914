"""Session features and the conversion model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators import features as ft
from clickweave.operators import intent
from clickweave.plans.inputs import clickstream, with_clickstream
from clickweave.sources.store import Workspace

FEATURES = ft.feature_names()
NO_PURCHASE_FEATURES = ft.feature_names(exclude=("purchase",))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return ft.session_features(clickstream(spark, folder)).select("session_id", *FEATURES, "logged_in", "conversion")


def session_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session state and bigram counts, login flag and purchase-count label; stored for training."""
    ws = Workspace(spark, "session_features")
    return ws.save(_features(spark, folder), "features")


def session_features_no_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Session features without any column touching the purchase state."""
    return _features(spark, folder).select("session_id", *NO_PURCHASE_FEATURES, "logged_in", "conversion")


def train_test_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """About 80/20 split of sessions by a hash of seed and session id."""
    return ft.split_sessions(_features(spark, folder), test_size, seed)


def _model(spark: SparkSession, folder: str, max_depth: int, ws: Workspace):
    """Fit and save the forest on the training sessions; returns it with all sessions and their ``test`` flag."""
    data = ws.save(_features(spark, folder), "features").withColumn("test", ft.is_test_session())
    model = ft.fit_conversion_model(data.where(~F.col("test")), FEATURES, max_depth=max_depth)
    model.write().overwrite().save(ws.table_path("conversion_model"))
    return model, data


def conversion_model(spark: SparkSession, folder: str, max_depth: int = 30) -> DataFrame:
    """Fit and save the forest; one row per tree with its size and depth."""
    ws = Workspace(spark, "conversion_model")
    model, _ = _model(spark, folder, max_depth, ws)
    return ft.tree_shapes(spark, model)


def conversion_predictions(spark: SparkSession, folder: str, max_depth: int = 30) -> DataFrame:
    """Test sessions scored by the forest, rounded half to even."""
    ws = Workspace(spark, "conversion_predictions")
    model, data = _model(spark, folder, max_depth, ws)
    return ws.save(ft.predict_conversion(model, data.where(F.col("test")), FEATURES), "predictions")


def confusion_matrix(spark: SparkSession, folder: str, max_depth: int = 30) -> DataFrame:
    """Test sessions by actual and predicted purchase count."""
    return ft.confusion_matrix(conversion_predictions(spark, folder, max_depth))


def model_accuracy(spark: SparkSession, folder: str, max_depth: int = 30) -> DataFrame:
    """Share of test sessions predicted exactly."""
    return ft.accuracy(conversion_predictions(spark, folder, max_depth))


def feature_importances(spark: SparkSession, folder: str, max_depth: int = 30) -> DataFrame:
    """Importance of each model feature, largest first."""
    ws = Workspace(spark, "feature_importances")
    model, _ = _model(spark, folder, max_depth, ws)
    return ft.feature_importances(spark, model, FEATURES)


def purchase_intent(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each test session is to buy, judged by its events before the first purchase; saves the model."""
    ws, names = Workspace(spark, "purchase_intent"), intent.evidence_names()
    sessions = ws.save(intent.session_evidence(clickstream(spark, folder)), "evidence").withColumn("test", ft.is_test_session())
    train = sessions.where(~F.col("test"))
    model = intent.fit_intent_model(train, names)
    if model is not None:
        model.write().overwrite().save(ws.table_path("intent_model"))
    share = train.agg(F.avg(F.col("bought").cast("double"))).first()[0] if model is None else None
    return intent.score_intent(model, sessions.where("test"), names, share or 0.0)


def _features_sql(codes: list[int]) -> str:
    code = "list_position(['page_view', 'view_item', 'add_to_cart', 'view_search_results', 'remove_from_cart', 'purchase'], {c}) - 1"
    states = ", ".join(f"count(*) FILTER (WHERE code = {i})::BIGINT AS s{i}" for i in codes)
    bigrams = ", ".join(
        f"count(*) FILTER (WHERE code = {i} AND next_code = {j})::BIGINT AS b{i}_{j}" for i in codes for j in codes
    )
    return with_clickstream(f"""
SELECT session_id, {states}, {bigrams},
       arg_min(logged_in, (event_timestamp, code, logged_in)) FILTER (WHERE logged_in IS NOT NULL) AS logged_in,
       count(*) FILTER (WHERE code = 5)::BIGINT AS conversion
FROM (SELECT *, {code.format(c='event_name')} AS code, {code.format(c='event_next')} AS next_code FROM clickstream)
WHERE session_id IS NOT NULL GROUP BY session_id
""")


# DuckDB statements of the feature jobs.
SESSION_FEATURES_SQL = _features_sql([1, 2, 3, 4, 5])
SESSION_FEATURES_NO_PURCHASE_SQL = _features_sql([1, 2, 3, 4])
TRAIN_TEST_SPLIT_SQL = with_clickstream("""
SELECT DISTINCT session_id,
       CAST(('0x' || substr(md5('42:' || session_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 < 0.2 AS test
FROM clickstream WHERE session_id IS NOT NULL
""")
