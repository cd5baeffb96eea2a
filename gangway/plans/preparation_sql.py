"""DuckDB SQL equivalents of the jobs in :mod:`gangway.plans.preparation`, run on the tables in a data directory."""

from gangway.passengers import FEATURES

FEATURE_LIST = ", ".join(FEATURES)

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
RAW_TITLE = rf"regexp_replace(nullif(regexp_extract(full_name, ',([^.]+)\.', 1), ''), '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"
TITLE_CODE = f"""
CASE {RAW_TITLE} WHEN 'Mr' THEN 1 WHEN 'Miss' THEN 2 WHEN 'Mlle' THEN 2 WHEN 'Ms' THEN 2
    WHEN 'Mrs' THEN 3 WHEN 'Mme' THEN 3 WHEN 'Master' THEN 4 ELSE 5 END
"""
SEX_CODE = "CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END"
FAMILY_COLUMNS = """
sibsp::BIGINT + parch + 1 AS family_size,
CASE WHEN family_size = 1 THEN 1 ELSE 0 END AS is_alone,
CASE WHEN isfinite(fare) THEN round_even(fare / nullif(family_size, 0) * 1e4, 0) / 1e4 END AS fare_per_person
"""


def _impute_median_sql(column: str, source_table: str) -> str:
    sorted_values = f"SELECT list({column} ORDER BY {column}) AS v FROM {source_table} WHERE isfinite({column})"
    median = (
        f"SELECT (v[(len(v) + 1) // 2] + v[len(v) // 2 + 1]) / 2 FROM ({sorted_values})"
    )
    return f"CASE WHEN isfinite({column}) THEN {column} ELSE ({median}) END"


def _impute_port_code_sql(source_table: str) -> str:
    mode = f"SELECT embarked FROM {source_table} WHERE embarked IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return (
        f"CASE coalesce(embarked, ({mode})) WHEN 'C' THEN 1 WHEN 'Q' THEN 2 ELSE 0 END"
    )


def prepare_features_sql(table: str, reference_table: str) -> str:
    """Build a feature query for all rows of ``table``, imputing with the medians and mode of ``reference_table``."""
    return f"""
    SELECT *, {TITLE_CODE} AS title, {FAMILY_COLUMNS},
        {' AND '.join(f'{feature} IS NOT NULL' for feature in FEATURES)} AS scorable
    FROM (SELECT * REPLACE ({_impute_median_sql('age', reference_table)} AS age, {_impute_median_sql('fare', reference_table)} AS fare,
                            {_impute_port_code_sql(reference_table)} AS embarked, {SEX_CODE} AS sex)
          FROM {table})
    """


def _labelled_features_sql(split: str) -> str:
    features_query = prepare_features_sql(f"passengers_{split}", f"passengers_{split}")
    return f"""
    SELECT '{split}' AS side, passenger_id, survived, {FEATURE_LIST} FROM ({features_query}) WHERE scorable AND survived IN (0, 1)
    """


RULE_VIOLATIONS = """
WITH passengers AS (
    SELECT 'train' AS side, * FROM passengers_train UNION ALL BY NAME SELECT 'test' AS side, * FROM passengers_test)
SELECT *, count(*) OVER (PARTITION BY side, passenger_id)::INT AS broken_rules FROM (
    SELECT side, passenger_id, 'label' AS reason FROM passengers WHERE (survived IN (0, 1)) IS NOT TRUE
    UNION ALL SELECT side, passenger_id, 'sex' FROM passengers WHERE (sex IN ('male', 'female')) IS NOT TRUE
    UNION ALL SELECT side, passenger_id, 'pclass' FROM passengers WHERE pclass IS NULL
    UNION ALL SELECT side, passenger_id, 'family' FROM passengers WHERE (sibsp::BIGINT + parch + 1 <> 0) IS NOT TRUE)
"""

MEDIAN_IMPUTED_VALUES = f"""
SELECT passenger_id, {_impute_median_sql('age', 'passengers_train')} AS age,
    {_impute_median_sql('fare', 'passengers_train')} AS fare,
    isfinite(p.age) IS NOT TRUE AS age_was_missing, isfinite(p.fare) IS NOT TRUE AS fare_was_missing
FROM passengers_train p
"""

MODE_IMPUTED_PORTS = """
SELECT passenger_id,
    coalesce(embarked, (SELECT embarked FROM passengers_unlabeled WHERE embarked IS NOT NULL
                        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS embarked,
    p.embarked IS NULL AS was_missing
FROM passengers_unlabeled p
"""

CATEGORY_CODES = f"""
SELECT passenger_id, {SEX_CODE} AS sex_code, sex_code IS NULL AS sex_rejected,
    CASE embarked WHEN 'C' THEN 1 WHEN 'Q' THEN 2 ELSE 0 END AS embarked_code,
    (embarked IN ('S', 'C', 'Q')) IS NOT TRUE AS embarked_defaulted
FROM passengers_train
"""

TITLES = f"""
SELECT passenger_id, raw_title, ['Mr', 'Miss', 'Mrs', 'Master', 'Rare'][title] AS title_group, title
FROM (SELECT passenger_id, {RAW_TITLE} AS raw_title, {TITLE_CODE} AS title FROM passengers_train)
"""

FAMILY_FEATURES = f"SELECT passenger_id, {FAMILY_COLUMNS} FROM passengers_train"

PROCESSED_TABLE = f"""
SELECT passenger_id, survived, pclass, {SEX_CODE} AS sex, {_impute_median_sql('age', 'passengers_train')} AS age,
    sibsp, parch, {_impute_median_sql('fare', 'passengers_train')} AS fare,
    {_impute_port_code_sql('passengers_train')} AS embarked, title, family_size, is_alone, fare_per_person
FROM (SELECT *, {TITLE_CODE} AS title, {FAMILY_COLUMNS} FROM passengers_train WHERE sex IN ('male', 'female'))
"""

UNLABELED_FEATURES = f"""
SELECT passenger_id, {FEATURE_LIST}, scorable FROM ({prepare_features_sql('passengers_unlabeled', 'passengers_train')})
"""

TRAIN_FEATURES = _labelled_features_sql("train")
TEST_FEATURES = _labelled_features_sql("test")
MODEL_FEATURES = f"{TRAIN_FEATURES} UNION ALL {TEST_FEATURES}"

_STDDEV_TEMPLATE = "CASE WHEN min({0}) = max({0}) THEN 1 ELSE stddev_pop({0}) END"

SCALER = f"""
SELECT unnest({list(FEATURES)}) AS feature, unnest(range(1, 12))::INT AS feature_no, count(*) AS row_count,
    unnest([{', '.join(f'avg({feature})' for feature in FEATURES)}]) AS center,
    unnest([{', '.join(map(_STDDEV_TEMPLATE.format, FEATURES))}]) AS spread
FROM ({TRAIN_FEATURES})
"""

_SCALED_FEATURE_TEMPLATE = (
    "({0} - (SELECT avg({0}) FROM train)) / (SELECT "
    + _STDDEV_TEMPLATE
    + " FROM train) AS {0}"
)

SCALED_FEATURES = f"""
WITH train AS MATERIALIZED ({TRAIN_FEATURES})
SELECT side, passenger_id, survived, {', '.join(map(_SCALED_FEATURE_TEMPLATE.format, FEATURES))}
FROM ({MODEL_FEATURES}) WHERE EXISTS (FROM train)
"""

FOLDS = """
WITH labelled AS (
    SELECT passenger_id, survived, min(passenger_id) OVER (PARTITION BY survived) AS first_id,
        row_number() OVER (PARTITION BY survived ORDER BY passenger_id) AS seat
    FROM passengers_train WHERE survived IN (0, 1)),
dealt AS (SELECT survived, ((row_number() OVER (ORDER BY first_id) - 1) % 5)::INT AS fold FROM labelled),
seats AS (SELECT *, row_number() OVER (PARTITION BY survived ORDER BY fold) AS seat FROM dealt)
SELECT passenger_id, survived, fold FROM labelled JOIN seats USING (survived, seat)
"""
