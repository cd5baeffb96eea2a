"""Expected results of the jobs in :mod:`gangway.plans.evaluation`, as DuckDB SQL over the tables in a data directory."""

_RUN_KEYS = "run_id, model_name"
_VALID_PREDICTION_FILTER = "survived IN (0, 1) AND predicted IN (0, 1)"


def round_fraction_sql(numerator: str, denominator: str, decimals: int = 4) -> str:
    """Build an expression that divides two integers and rounds half to even, or is null if the denominator is 0."""
    dividend = f"(({numerator})::HUGEINT * {10**decimals})"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    quotient = f"({dividend} // {divisor})"
    twice_remainder = f"2 * ({dividend} % {divisor})"
    increment = f"CASE WHEN {twice_remainder} > {divisor} THEN 1 WHEN {twice_remainder} = {divisor} THEN {quotient} % 2 ELSE 0 END"
    return f"({quotient} + {increment})::DOUBLE / {10**decimals}"


def confusion_metrics_sql(predictions: str, group_by: str) -> str:
    """Build a query for the confusion matrix counts and rounded classification metrics per group."""
    return f"""
    SELECT *, coalesce({round_fraction_sql('tp + tn', 'tp + fp + fn + tn')}, 0) AS accuracy,
        coalesce({round_fraction_sql('tp', 'tp + fp')}, 0) AS precision, coalesce({round_fraction_sql('tp', 'tp + fn')}, 0) AS recall,
        coalesce({round_fraction_sql('2 * tp', '2 * tp + fp + fn')}, 0) AS f1_score
    FROM (SELECT {group_by},
              count(*) FILTER (survived = 1 AND predicted = 1) AS tp,
              count(*) FILTER (survived = 0 AND predicted = 1) AS fp,
              count(*) FILTER (survived = 1 AND predicted = 0) AS fn,
              count(*) FILTER (survived = 0 AND predicted = 0) AS tn
          FROM {predictions} WHERE {_VALID_PREDICTION_FILTER} GROUP BY ALL)
    """


def roc_auc_sql(predictions: str, group_by: str) -> str:
    """Build a query for the ROC AUC per group, using the rank-sum formula."""
    return f"""
    SELECT {group_by}, positives, negatives,
        {round_fraction_sql('twice_the_ranks - positives * (positives + 1)', '2 * positives * negatives')} AS roc_auc
    FROM (SELECT {group_by}, count(*) FILTER (used AND survived = 1) AS positives,
              count(*) FILTER (used AND survived = 0) AS negatives,
              sum(first_rank + last_rank) FILTER (used AND survived = 1) AS twice_the_ranks
          FROM (SELECT *, rank() OVER scores AS first_rank, count(*) OVER scores AS last_rank
                FROM (SELECT *, survived IN (0, 1) AND isfinite(probability) AS used FROM {predictions})
                WINDOW scores AS (PARTITION BY {group_by}, used ORDER BY probability))
          GROUP BY ALL)
    """


LEADERBOARD = f"""
SELECT {_RUN_KEYS}, count(*)::INT AS folds, list(accuracy ORDER BY fold) AS cv_scores, avg(accuracy) AS mean_cv,
    stddev_pop(accuracy) AS std_cv
FROM (SELECT {_RUN_KEYS}, fold, avg((survived = predicted)::INT) AS accuracy
      FROM (SELECT DISTINCT * FROM fold_predictions WHERE {_VALID_PREDICTION_FILTER}) GROUP BY ALL)
GROUP BY ALL
"""

BEST_MODELS = f"""
SELECT {_RUN_KEYS}, mean_cv, candidates
FROM (SELECT *, max(mean_cv) OVER run AS highest, count(*) OVER run::INT AS candidates
      FROM ({LEADERBOARD}) WINDOW run AS (PARTITION BY run_id))
WHERE highest - mean_cv <= 1e-12
QUALIFY row_number() OVER (
    PARTITION BY run_id
    ORDER BY CASE model_name WHEN 'RandomForest' THEN 1 WHEN 'GradientBoosting' THEN 2
                             WHEN 'LogisticRegression' THEN 3 ELSE 4 END, model_name) = 1
"""

CONFUSION_METRICS = confusion_metrics_sql("holdout_predictions", _RUN_KEYS)

ROC_AUC = roc_auc_sql("holdout_predictions", _RUN_KEYS)

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT {_RUN_KEYS}, label, count(*) FILTER (survived = label) AS support, count(*) FILTER (predicted = label) AS calls,
        count(*) FILTER (survived = label AND predicted = label) AS hits, avg((survived = predicted)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS label FROM holdout_predictions WHERE {_VALID_PREDICTION_FILTER}) GROUP BY ALL),
classes AS (
    SELECT {_RUN_KEYS}, label::VARCHAR AS entry, coalesce(hits / nullif(calls, 0), 0) AS precision,
        coalesce(hits / nullif(support, 0), 0) AS recall, 2 * hits / (calls + support) AS f1_score, support, accuracy
    FROM counts WHERE calls + support > 0)
FROM classes
UNION ALL
SELECT {_RUN_KEYS}, 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT, min(accuracy)
FROM classes GROUP BY {_RUN_KEYS}
UNION ALL
SELECT {_RUN_KEYS}, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1_score * support) / sum(support), sum(support)::BIGINT, min(accuracy)
FROM classes GROUP BY {_RUN_KEYS}
"""

_SEGMENT_KEYS = f"{_RUN_KEYS}, sex, pclass"

SEGMENT_METRICS = f"""
WITH judged AS (FROM holdout_predictions WHERE {_VALID_PREDICTION_FILTER} AND sex IS NOT NULL AND pclass IS NOT NULL),
rates AS (
    SELECT {_SEGMENT_KEYS}, count(*) AS passengers, {round_fraction_sql('sum(survived)', 'count(*)')} AS survival_rate,
        {round_fraction_sql('sum(predicted)', 'count(*)')} AS predicted_rate,
        {round_fraction_sql('sum((survived = predicted)::INT)', 'count(*)')} AS accuracy
    FROM judged GROUP BY ALL)
SELECT rates.*, roc_auc FROM rates JOIN ({roc_auc_sql('judged', _SEGMENT_KEYS)}) USING ({_SEGMENT_KEYS})
"""

REPORT_METRICS = f"""
SELECT {_RUN_KEYS}, accuracy, precision, recall, f1_score, roc_auc, f1_class_0, f1_class_1, f1_macro, f1_weighted, support
FROM ({CONFUSION_METRICS})
JOIN ({ROC_AUC}) USING ({_RUN_KEYS})
JOIN (SELECT {_RUN_KEYS}, max(f1_score) FILTER (entry = '0') AS f1_class_0, max(f1_score) FILTER (entry = '1') AS f1_class_1,
          max(f1_score) FILTER (entry = 'macro avg') AS f1_macro,
          max(f1_score) FILTER (entry = 'weighted avg') AS f1_weighted, max(support) AS support
      FROM ({CLASSIFICATION_REPORT}) GROUP BY ALL) USING ({_RUN_KEYS})
"""
