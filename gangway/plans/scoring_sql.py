"""DuckDB SQL equivalents of the jobs in :mod:`gangway.plans.scoring`, run on the tables in a data directory."""

from gangway.passengers import FEATURES
from gangway.plans.evaluation_sql import roc_auc_sql, confusion_metrics_sql
from gangway.plans.preparation_sql import (
    FEATURE_LIST,
    TEST_FEATURES,
    UNLABELED_FEATURES,
)

PREDICTED = "(probability > 0.5)::INT AS predicted"
VERDICT = "CASE WHEN probability > 0.5 THEN 'SURVIVED' WHEN probability <= 0.5 THEN 'DID NOT SURVIVE' END AS verdict"

# Trees are traversed with one join per level, down to this depth.
_MAX_TREE_DEPTH = 12
_TREE_TRAVERSAL_JOINS = "".join(f"""
    LEFT JOIN nodes n{k + 1} ON n{k + 1}.tree_no = n0.tree_no AND n{k + 1}.node_no = 2 * n{k}.node_no
        + CASE WHEN x[n{k}.feature_no] <= n{k}.threshold THEN 0 WHEN n{k}.feature IS NOT NULL THEN 1 END
    """ for k in range(_MAX_TREE_DEPTH))
_NODE_VALUES_DEEPEST_FIRST = ", ".join(
    f"n{k}.node_value" for k in range(_MAX_TREE_DEPTH, -1, -1)
)


def scored(features_query: str, model_name: str) -> str:
    """Build a query that adds the saved model's ``probability`` to ``features_query``; null if any feature is null."""
    return f"""
    WITH unscored AS MATERIALIZED (SELECT *, [{FEATURE_LIST}]::DOUBLE[] AS raw FROM ({features_query})),
    vectors AS MATERIALIZED (
        SELECT raw, row_number() OVER () AS vector_no
        FROM unscored WHERE list_count(raw) = {len(FEATURES)} GROUP BY raw),
    inputs AS MATERIALIZED (
        SELECT vector_no, feature, feature_no, (amount - center) / spread AS scaled
        FROM (SELECT vector_no, unnest({list(FEATURES)}) AS feature, unnest(raw) AS amount FROM vectors)
        JOIN saved_scaler USING (feature)),
    nodes AS MATERIALIZED (FROM saved_tree_nodes LEFT JOIN saved_scaler USING (feature) WHERE model_name = '{model_name}'),
    leaves AS (
        SELECT vector_no, sum(coalesce({_NODE_VALUES_DEEPEST_FIRST})::DECIMAL(38, 20))::DOUBLE AS leaf_sum, count(*) AS trees
        FROM (SELECT vector_no, list(scaled ORDER BY feature_no) AS x FROM inputs GROUP BY vector_no)
        JOIN nodes n0 ON n0.node_no = 1 {_TREE_TRAVERSAL_JOINS}
        GROUP BY vector_no),
    terms AS (
        SELECT vector_no, intercept, learning_rate,
            sum(scaled * coefficients[feature_no] ORDER BY feature_no) AS weighted
        FROM inputs, saved_models WHERE model_name = '{model_name}' GROUP BY ALL),
    probabilities AS (
        SELECT raw,
            CASE '{model_name}' WHEN 'RandomForest' THEN leaf_sum / trees
                WHEN 'GradientBoosting' THEN 1 / (1 + exp(-(intercept + learning_rate * leaf_sum)))
                ELSE 1 / (1 + exp(-(intercept + weighted))) END AS probability
        FROM vectors JOIN terms USING (vector_no) LEFT JOIN leaves USING (vector_no))
    SELECT unscored.* EXCLUDE (raw), probability FROM unscored LEFT JOIN probabilities USING (raw)
    """


_FORM_CODES = """
list_position(['Male', 'Female'], sex) - 1 AS sex,
list_position(['Southampton (S)', 'Cherbourg (C)', 'Queenstown (Q)'], embarked) - 1 AS embarked,
list_position(['Mr', 'Miss', 'Mrs', 'Master', 'Rare'], title) AS title,
age::DOUBLE AS age
"""

VALIDATED_REQUESTS = f"""
SELECT request_id, session_id, requested_at, error_field,
    {', '.join(f'CASE WHEN error_field IS NULL THEN {feature} END AS {feature}' for feature in FEATURES)}
FROM (
    SELECT *, sibsp::BIGINT + parch + 1 AS family_size, (family_size = 1)::INT AS is_alone,
        fare / nullif(family_size, 0) AS fare_per_person,
        CASE WHEN (pclass BETWEEN 1 AND 3) IS NOT TRUE THEN 'pclass'
             WHEN sex IS NULL THEN 'sex'
             WHEN (age BETWEEN 0 AND 80) IS NOT TRUE THEN 'age'
             WHEN (sibsp BETWEEN 0 AND 8) IS NOT TRUE THEN 'sibsp'
             WHEN (parch BETWEEN 0 AND 6) IS NOT TRUE THEN 'parch'
             WHEN (fare BETWEEN 0 AND 520) IS NOT TRUE THEN 'fare'
             WHEN embarked IS NULL THEN 'embarked'
             WHEN title IS NULL THEN 'title' END AS error_field
    FROM (SELECT DISTINCT * REPLACE ({_FORM_CODES}) FROM score_requests))
"""

REQUEST_FEATURES = (
    f"SELECT * EXCLUDE (session_id, requested_at) FROM ({VALIDATED_REQUESTS})"
)

REQUESTS_SCORED_BY_FOREST = scored(VALIDATED_REQUESTS, "RandomForest")

RESPONSES = f"""
SELECT request_id, error_field, probability, {VERDICT}, round_even(100 * probability, 1) AS survival_pct,
    round_even(100 * (1 - probability), 1) AS not_survival_pct
FROM ({REQUESTS_SCORED_BY_FOREST})
"""

OUTCOME_PROBABILITIES = f"""
SELECT request_id, unnest(['Survived', 'Did Not Survive']) AS outcome,
    unnest([r.probability, 1 - r.probability]) AS probability
FROM ({REQUESTS_SCORED_BY_FOREST}) r WHERE error_field IS NULL
"""

UNLABELED_PREDICTIONS = f"""
SELECT passenger_id, probability, {PREDICTED} FROM ({scored(UNLABELED_FEATURES, 'RandomForest')})
"""

_TEST_PREDICTIONS = " UNION ALL ".join(f"""
    SELECT '{model}' AS model_name, passenger_id, survived, probability, {PREDICTED}
    FROM ({scored(TEST_FEATURES, model)})
    """ for model in ("RandomForest", "GradientBoosting", "LogisticRegression"))

TEST_PROBABILITIES = f"SELECT * EXCLUDE (survived) FROM ({_TEST_PREDICTIONS})"

TEST_METRICS = f"""
WITH predictions AS MATERIALIZED ({_TEST_PREDICTIONS})
SELECT model_name, coalesce(tp + fp + fn + tn, 0) AS test_rows, coalesce(COLUMNS(c.* EXCLUDE (model_name)), 0), roc_auc
FROM saved_models
LEFT JOIN ({confusion_metrics_sql('predictions', 'model_name')}) c USING (model_name)
LEFT JOIN ({roc_auc_sql('predictions', 'model_name')}) USING (model_name)
"""

TREE_IMPORTANCES = """
WITH masses AS (SELECT *, sample_count * impurity AS mass FROM saved_tree_nodes),
gains AS (
    SELECT n.model_name, n.feature, n.mass - l.mass - r.mass AS gain,
        sum(gain) OVER (PARTITION BY n.model_name, n.tree_no) AS tree_gain
    FROM masses n
    JOIN masses l ON l.model_name = n.model_name AND l.tree_no = n.tree_no AND l.node_no = 2 * n.node_no
    JOIN masses r ON r.model_name = n.model_name AND r.tree_no = n.tree_no AND r.node_no = 2 * n.node_no + 1
    WHERE n.feature IS NOT NULL),
credits AS (
    SELECT model_name, feature,
        sum(CASE WHEN model_name = 'RandomForest' THEN gain / nullif(tree_gain, 0) ELSE gain END) AS credit
    FROM gains GROUP BY ALL),
shares AS (
    SELECT model_name, feature, feature_no,
        coalesce(credit / nullif(sum(credit) OVER (PARTITION BY model_name), 0), 0) AS importance
    FROM (FROM (SELECT DISTINCT model_name FROM saved_tree_nodes), saved_scaler)
    LEFT JOIN credits USING (model_name, feature))
SELECT model_name, feature, importance,
    row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature_no)::INT AS place
FROM shares QUALIFY place <= 15
"""
