"""Expected results of the jobs in :mod:`gangway.plans.exploration`, as DuckDB SQL over the tables in a data directory."""

from gangway.passengers import FEATURES, LABEL
from gangway.plans.evaluation_sql import round_fraction_sql
from gangway.plans.preparation_sql import PROCESSED_TABLE, TITLES

_TRAIN_COLUMNS = {
    "passenger_id": "bigint",
    "survived": "int",
    "pclass": "int",
    "full_name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
    "boat": "string",
    "body": "int",
    "home_dest": "string",
}
_SURVIVAL_AGGREGATES = "count(*) AS passengers, sum(survived)::BIGINT AS survivors, avg(survived) AS survival_rate"
_QUARTILES = "quantile_cont({0}, 0.25) AS q1, quantile_cont({0}, 0.5) AS median, quantile_cont({0}, 0.75) AS q3"
_FINITE_VALUES_TEMPLATE = "SELECT CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END AS x FROM passengers_{1}"

_union_all = "\nUNION ALL\n".join

FIRST_ROWS = """
SELECT * REPLACE (CASE WHEN NOT isnan(age) THEN age END AS age, CASE WHEN NOT isnan(fare) THEN fare END AS fare)
FROM passengers_train ORDER BY passenger_id LIMIT 5
"""

TABLE_INFO = _union_all(f"""
    SELECT '{column}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        count({column}) {f'FILTER (NOT isnan({column}))' if data_type == 'double' else ''} AS non_null_count,
        count(*) AS row_count, {len(_TRAIN_COLUMNS)} AS column_count
    FROM passengers_train
    """ for position, (column, data_type) in enumerate(_TRAIN_COLUMNS.items(), start=1))

MISSING_COUNTS = f"""
SELECT column_name, row_count - non_null_count AS missing_count,
    row_number() OVER (ORDER BY missing_count DESC, column_no)::INT AS place
FROM ({TABLE_INFO}) WHERE missing_count > 0
"""

NUMERIC_SUMMARY = _union_all(f"""
    SELECT '{column}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, {_QUARTILES.format('x')}, max(x) AS max_value
    FROM ({_FINITE_VALUES_TEMPLATE.format(column, 'train')})
    """ for column in ("survived", "pclass", "age", "sibsp", "parch", "fare", "body"))

_PROFILES = _union_all(
    f"""
    SELECT '{split}' AS side, '{column}' AS column_name, count(*) AS row_count, count(*) - count(x) AS missing_count,
        avg(x) AS mean, median(x) AS median, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS spread
    FROM ({_FINITE_VALUES_TEMPLATE.format(column, split)})
    """
    for split in ("train", "test", "unlabeled")
    for column in ("pclass", "age", "sibsp", "parch", "fare")
)

TABLE_PROFILES = f"""
WITH profiles AS MATERIALIZED ({_PROFILES})
SELECT p.* EXCLUDE (spread), (p.mean - train.mean) / train.spread AS scaled_mean
FROM profiles p JOIN profiles train ON train.side = 'train' AND train.column_name = p.column_name
"""

LABEL_SHARES = f"""
SELECT survived, passengers, {round_fraction_sql('100 * passengers', 'total', 1)} AS share_pct,
    row_number() OVER (ORDER BY passengers DESC, survived)::INT AS place
FROM (SELECT survived, count(*) AS passengers, sum(count(*)) OVER () AS total
      FROM passengers_train WHERE survived IS NOT NULL GROUP BY survived)
"""

RAW_TITLE_COUNTS = f"""
SELECT *, passengers / sum(passengers) OVER () AS share,
    row_number() OVER (ORDER BY passengers DESC, raw_title) AS place
FROM (SELECT raw_title, title_group, count(*) AS passengers FROM ({TITLES}) WHERE raw_title IS NOT NULL GROUP BY ALL)
"""

SURVIVAL_BY_ATTRIBUTE = _union_all(f"""
    SELECT '{attribute}' AS attribute, {attribute}::VARCHAR AS attribute_value, {_SURVIVAL_AGGREGATES}
    FROM passengers_train WHERE survived IN (0, 1) AND {attribute} IS NOT NULL GROUP BY {attribute}
    """ for attribute in ("sex", "pclass"))

SURVIVAL_BY_TITLE = f"SELECT title, {_SURVIVAL_AGGREGATES} FROM ({PROCESSED_TABLE}) WHERE survived IN (0, 1) GROUP BY title"

SURVIVAL_BY_FAMILY_SIZE = f"""
SELECT family_size, {_SURVIVAL_AGGREGATES} FROM ({PROCESSED_TABLE})
WHERE survived IN (0, 1) AND family_size IS NOT NULL GROUP BY family_size
"""

SURVIVAL_BY_TICKET = f"""
SELECT ticket, {_SURVIVAL_AGGREGATES}, count(*) / sum(count(*)) OVER () AS share
FROM passengers_train WHERE survived IN (0, 1) AND ticket IS NOT NULL GROUP BY ticket
"""

AGE_HISTOGRAM = """
WITH ages AS (SELECT survived, age FROM passengers_train WHERE isfinite(age) AND survived IN (0, 1)),
extent AS (
    SELECT CASE WHEN min(age) = max(age) THEN 0.5 ELSE 0 END AS pad, min(age) - pad AS lo, max(age) + pad AS hi
    FROM ages),
counts AS (
    SELECT survived, least(floor(30 * (age - lo) / (hi - lo)), 29)::INT AS bin_no, count(*) AS passengers
    FROM ages, extent GROUP BY ALL),
bins AS (SELECT survived, unnest(range(30))::INT AS bin_no, lo, hi FROM (SELECT DISTINCT survived FROM ages), extent)
SELECT survived, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start, lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end,
    coalesce(passengers, 0) AS passengers
FROM bins LEFT JOIN counts USING (survived, bin_no)
"""

_DENSITY_TEMPLATE = """
WITH sample AS (
    SELECT survived, {0} AS x, min({0}) OVER () AS lo, max({0}) OVER () AS hi, count(*) OVER label AS n,
        stddev_samp({0}) OVER label * pow(n, -0.2) AS bandwidth, count(DISTINCT {0}) OVER label AS distinct_values
    FROM passengers_train WHERE isfinite({0}) AND survived IN (0, 1) WINDOW label AS (PARTITION BY survived)),
points AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS {0}
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM sample WHERE distinct_values > 1))
SELECT survived, point_no, {0}, bandwidth,
    avg(exp(-pow(({0} - x) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density,
    density * n * (hi - lo) / 30 AS curve_height
FROM points GROUP BY survived, point_no, {0}, bandwidth, n, lo, hi
"""

AGE_DENSITY = f"SELECT * EXCLUDE (bandwidth) FROM ({_DENSITY_TEMPLATE.format('age')})"

EXACT_FARE_DENSITY = (
    f"SELECT * EXCLUDE (curve_height) FROM ({_DENSITY_TEMPLATE.format('fare')})"
)

_FARES_WITH_IQR_BOUNDS = f"""
WITH fares AS (FROM passengers_train WHERE isfinite(fare) AND survived IN (0, 1))
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM fares JOIN (SELECT pclass, survived, {_QUARTILES.format('fare')} FROM fares GROUP BY ALL) USING (pclass, survived)
"""

FARE_BOX_STATS = f"""
SELECT pclass, survived, count(*) AS passengers, q1, median, q3,
    least(min(fare) FILTER (fare >= lower_fence), q1) AS whisker_low,
    greatest(max(fare) FILTER (fare <= upper_fence), q3) AS whisker_high,
    count(*) FILTER (fare < lower_fence OR fare > upper_fence) AS outliers
FROM ({_FARES_WITH_IQR_BOUNDS}) GROUP BY pclass, survived, q1, median, q3
"""

FARE_OUTLIERS = f"""
SELECT passenger_id, pclass, survived, fare, CASE WHEN fare < lower_fence THEN 'low' ELSE 'high' END AS direction,
    CASE WHEN fare < lower_fence THEN lower_fence ELSE upper_fence END AS fence
FROM ({_FARES_WITH_IQR_BOUNDS}) WHERE fare < lower_fence OR fare > upper_fence
"""

_CORRELATION_COLUMNS = (LABEL, *FEATURES)

FEATURE_CORRELATIONS = f"WITH processed AS MATERIALIZED ({PROCESSED_TABLE})" + _union_all(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r
    FROM processed WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """
    for index, a in enumerate(_CORRELATION_COLUMNS)
    for b in _CORRELATION_COLUMNS[:index]
)

REPORT_TOTALS = _union_all(
    f"""
    SELECT '{name}' AS section_name, count(*) AS row_count, coalesce(sum({column}), 0)::DOUBLE AS total FROM ({query})
    """
    for name, query, column in (
        ("first_rows", FIRST_ROWS, "pclass"),
        ("table_info", TABLE_INFO, "non_null_count"),
        ("describe_numeric", NUMERIC_SUMMARY, "mean"),
        ("missing_counts", MISSING_COUNTS, "missing_count"),
        ("label_shares", LABEL_SHARES, "passengers"),
        ("survival_by_attribute", SURVIVAL_BY_ATTRIBUTE, "survival_rate"),
        ("age_histogram", AGE_HISTOGRAM, "passengers"),
        ("age_density", AGE_DENSITY, "density"),
        ("fare_box_stats", FARE_BOX_STATS, "median"),
        ("feature_correlations", FEATURE_CORRELATIONS, "r"),
        ("survival_by_family_size", SURVIVAL_BY_FAMILY_SIZE, "survival_rate"),
        ("survival_by_title", SURVIVAL_BY_TITLE, "survival_rate"),
    )
)
