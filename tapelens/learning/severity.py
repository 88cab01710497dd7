"""Predict report severity from findings, as a fallback when the LLM is slow or unavailable."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tapelens.detection.feed import PRICE_MOVE, VOLUME_SPIKE
from tapelens.functions.json import json_boolean, json_member, json_number
from tapelens.functions.numbers import finite
from tapelens.functions.text import quoted_list
from tapelens.investigation.reports import with_stored_findings
from tapelens.session import cached

# Class labels in index order. The first is the default prediction when there is no training data.
LABELS = ("MEDIUM", "HIGH", "LOW")

# Sentinel below all valid feature values, so a single tree split can isolate missing values.
MISSING_VALUE = -1000

_LABELS_ARRAY = f"array({quoted_list(LABELS)})"


def _extract_numeric_field(finding: str, *field_names: str) -> str:
    field_exprs = (json_member(f"findings.{finding}", name) for name in field_names)
    return json_number(f"coalesce({', '.join(field_exprs)})")


_IS_SECTOR_WIDE = json_boolean(
    json_member("findings.sector_peers", "is_sector_wide_event")
)

FEATURES = {
    "type": f"CASE anomaly_type WHEN '{VOLUME_SPIKE}' THEN 0 WHEN '{PRICE_MOVE}' THEN 1 END",
    "score": "anomaly_score",
    "steps": "steps_taken",
    "trend": _extract_numeric_field("price_history", "trend_pct", "5d_trend_pct"),
    "anomalous_peers": _extract_numeric_field("sector_peers", "anomalous_peers_count"),
    "sector_wide": _IS_SECTOR_WIDE,
    "filings": _extract_numeric_field("sec_filings", "total_filings"),
    "insider_trades": _extract_numeric_field("sec_filings", "form4_count"),
    "material_events": _extract_numeric_field("sec_filings", "form8k_count"),
    "put_call_ratio": _extract_numeric_field("options_data", "put_call_ratio"),
    "volatility": _extract_numeric_field("options_data", "avg_iv_pct"),
}


def _build_features(reports: DataFrame) -> DataFrame:
    raw_features = with_stored_findings(reports).selectExpr(
        "anomaly_id",
        "severity",
        *(f"double({expr}) AS {name}" for name, expr in FEATURES.items()),
    )
    imputed_exprs = (
        f"coalesce({finite(name)}, {MISSING_VALUE}) AS {name}" for name in FEATURES
    )
    return raw_features.selectExpr("anomaly_id", "severity", *imputed_exprs)


def train(reports: DataFrame, model_path: str) -> PipelineModel:
    """Fit a shallow decision tree to the reports with a valid severity, and save it.

    A tree suits the mostly rule-based verdicts and is easy for analysts to interpret. Without
    labelled reports, the saved pipeline has no classifier stage. ``model_path`` must not exist yet.
    """
    train_df = _build_features(
        reports.filter(f"array_contains({_LABELS_ARRAY}, severity)")
    ).selectExpr("*", f"double(array_position({_LABELS_ARRAY}, severity) - 1) AS label")
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features")]
    with cached(train_df):
        if not train_df.isEmpty():
            stages.append(
                DecisionTreeClassifier(maxDepth=4, minInstancesPerNode=10, seed=0)
            )
        model = Pipeline(stages=stages).fit(train_df)
    model.save(model_path)
    return model


def load(model_path: str) -> PipelineModel:
    return PipelineModel.load(model_path)


def predict(model: PipelineModel, reports: DataFrame) -> DataFrame:
    """Return each report's predicted and stored severity; the stored value is not a feature."""
    scored = model.transform(_build_features(reports))
    if "prediction" in scored.columns:
        scored = scored.withColumn("shares", vector_to_array("probability"))
    else:
        scored = scored.selectExpr(
            "*", "0 AS prediction", f"array(1 / {len(LABELS)}) AS shares"
        )
    return scored.selectExpr(
        "anomaly_id",
        "severity",
        f"{_LABELS_ARRAY}[int(prediction)] AS predicted_severity",
        "array_max(shares) AS probability",
    )
