"""Predict on arrival which cases will need immunohistochemistry (IHC), so that spare sections can be cut up front."""

from pyspark.sql import DataFrame

from labtrail.models.contexts import ShrinkageEstimator
from labtrail.rules import slides
from labtrail.sources.tables import get_case_attributes

FEATURE_LEVELS = (
    ("specimen_type",),
    ("specimen_type", "priority"),
    ("specimen_type", "requester"),
)


def label_cases(requisitions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each case's features known on arrival, and the label ``needs_ihc``: whether it had an IHC staining."""
    ihc_cases = (
        events.filter(slides.IHC_STAINING.where)
        .selectExpr("requisitionid", "true AS needs_ihc")
        .distinct()
    )
    case_features = get_case_attributes(requisitions, "requester", "received_on")
    return case_features.join(ihc_cases, "requisitionid", "left").fillna(
        {"needs_ihc": False}
    )


def fit(labelled_cases: DataFrame) -> ShrinkageEstimator:
    """Fit the IHC rate. A strong prior prevents overfitting to clinics with few cases."""
    return ShrinkageEstimator.fit(
        labelled_cases, FEATURE_LEVELS, "needs_ihc", "avg(int(needs_ihc))", prior=20
    )
