"""Validation, feature encoding and response formatting for prediction form requests."""

from __future__ import annotations

from collections.abc import Sequence
from numbers import Real
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    create_map,
    explode,
    isnull,
    lit,
    when,
)

from gangway.functions.categories import lookup
from gangway.functions.family import family_size, fare_per_person, is_alone
from gangway.passengers import TITLE_CODES

# Form fields in validation order. Each domain is an inclusive range or a mapping of choices to codes.
FORM_FIELDS = {
    "pclass": (1, 3),
    "sex": {"Male": 0, "Female": 1},
    "age": (0, 80),
    "sibsp": (0, 8),
    "parch": (0, 6),
    "fare": (0, 520),
    "embarked": {"Southampton (S)": 0, "Cherbourg (C)": 1, "Queenstown (Q)": 2},
    "title": TITLE_CODES,
}

# Display labels for responses, keyed by predicted class.
VERDICT_LABELS = {0: "DID NOT SURVIVE", 1: "SURVIVED"}
OUTCOME_LABELS = {0: "Did Not Survive", 1: "Survived"}


class Form(NamedTuple):
    """The eight form inputs and their default values."""

    pclass: int = 3
    sex: str = "Male"
    age: int = 28
    sibsp: int = 0
    parch: int = 0
    fare: float = 32.0
    embarked: str = "Southampton (S)"
    title: str = "Mr"


def encode_requests(requests: DataFrame, keep_redeliveries: bool = False) -> DataFrame:
    """Encode form fields as features, deduplicating requests unless ``keep_redeliveries`` is set.

    ``error_field`` names the first field that is missing or outside its domain, in which case all features are null.
    Streaming deduplication keeps every ``request_id`` in state, because a duplicate may arrive arbitrarily late.
    """
    # Encode fields before deduplicating, so Spark shuffles less data and can use hash instead of sort aggregation.
    encoded = requests.withColumns(
        {
            field: _encode_form_field(col(field), domain)
            for field, domain in FORM_FIELDS.items()
        }
    )
    if not keep_redeliveries:
        encoded = encoded.dropDuplicates(["request_id"])

    size = family_size(col("sibsp"), col("parch"))
    features = {field: col(field) for field in FORM_FIELDS} | {
        "age": col("age").cast("double"),
        "family_size": size,
        "is_alone": is_alone(size),
        "fare_per_person": fare_per_person(col("fare"), size),
    }
    validated = encoded.withColumn(
        "error_field", coalesce(*(when(isnull(field), field) for field in FORM_FIELDS))
    )
    return validated.withColumns(
        {name: when(is_valid(), value) for name, value in features.items()}
    )


def validate_form(form: Form) -> None:
    """Validate a single form, raising a ValueError that names the first field missing or outside its domain."""
    for field, domain in FORM_FIELDS.items():
        value = getattr(form, field)
        if isinstance(domain, dict):
            if value not in domain:
                raise ValueError(
                    f"{field} must be one of {list(domain)}, not {value!r}"
                )
        elif (
            not isinstance(value, Real)
            or not domain[0] <= value <= domain[1]
            or (field != "fare" and value % 1)
        ):
            expected_type = "a number" if field == "fare" else "a whole number"
            raise ValueError(
                f"{field} must be {expected_type} from {domain[0]} to {domain[1]}, not {value!r}"
            )


def is_valid() -> Column:
    """Return whether an encoded request passed validation."""
    return col("error_field").isNull()


def verdict() -> Column:
    """Return the display label of the predicted class, or null if the request could not be scored."""
    return lookup(col("predicted"), VERDICT_LABELS).alias("verdict")


def format_responses(
    scored: DataFrame,
    passthrough_columns: Sequence[str | Column] = ("request_id", "error_field"),
) -> DataFrame:
    """Select ``passthrough_columns``, then the probability, verdict and both percentages (null for invalid requests)."""
    probability = col("probability")
    return scored.select(
        *passthrough_columns,
        probability,
        verdict(),
        bround(100 * probability, 1).alias("survival_pct"),
        bround(100 * (1 - probability), 1).alias("not_survival_pct"),
    )


def explode_outcome_probabilities(scored: DataFrame) -> DataFrame:
    """Explode each scored request into two rows, one per outcome with its probability."""
    probability = col("probability")
    outcomes = create_map(
        lit(OUTCOME_LABELS[1]), probability, lit(OUTCOME_LABELS[0]), 1 - probability
    )
    return scored.select(
        "request_id", explode(outcomes).alias("outcome", "probability")
    )


def _encode_form_field(value: Column, domain: tuple | dict) -> Column:
    """Return a numeric field's value or a categorical field's code, or null if the value is outside the domain."""
    return (
        lookup(value, domain)
        if isinstance(domain, dict)
        else when(value.between(*domain), value)
    )
