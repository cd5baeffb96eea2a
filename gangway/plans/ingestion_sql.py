"""Expected results of the jobs in :mod:`gangway.plans.ingestion`, as DuckDB SQL over the tables in a data directory."""

COMPLETED_SOURCE = """
SELECT * REPLACE (
        CASE WHEN isfinite(survived) THEN survived END AS survived,
        CASE WHEN isfinite(age) THEN age END AS age,
        CASE WHEN isfinite(fare) THEN fare END AS fare,
        nullif(sex, '') AS sex, nullif(embarked, '') AS embarked, nullif(class_name, '') AS class_name,
        nullif(who, '') AS who, nullif(deck, '') AS deck, nullif(embark_town, '') AS embark_town,
        nullif(alive, '') AS alive),
    'Doe, ' || CASE WHEN sex = 'male' AND isfinite(age) AND age < 15 THEN 'Master'
                    WHEN sex = 'male' THEN 'Mr'
                    WHEN isfinite(age) AND age < 18 THEN 'Miss'
                    ELSE 'Mrs' END || '. Placeholder' AS full_name,
    NULL::VARCHAR AS ticket, NULL::VARCHAR AS cabin
FROM source_passengers
"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'

MANIFEST_FIELDS = f"""
SELECT file_name, line_no,
    [CASE WHEN content NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'None') THEN content END FOR content IN
        [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)]] AS f
FROM manifest_lines
WHERE NOT starts_with(line_text, 'PassengerId,') AND regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{11}}')
"""

MANIFEST_RECORDS = rf"""
SELECT file_name, line_no, try_cast(f[1] AS BIGINT) AS passenger_id, try_cast(f[2] AS INT) AS survived,
    try_cast(f[3] AS INT) AS pclass, f[4] AS full_name, f[5] AS sex, try_cast(f[6] AS DOUBLE) AS age,
    try_cast(f[7] AS INT) AS sibsp, try_cast(f[8] AS INT) AS parch, f[9] AS ticket,
    try_cast(f[10] AS DOUBLE) AS fare, f[11] AS cabin, f[12] AS embarked
FROM ({MANIFEST_FIELDS})
WHERE len([x FOR x IN [f[1], f[2], f[3], f[7], f[8]] IF NOT regexp_full_match(x, '-?[0-9]+')]) = 0
  AND len([x FOR x IN [f[6], f[10]] IF NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')]) = 0
  AND len([x FOR x IN [f[2], f[3], f[7], f[8]] IF x IS NOT NULL AND try_cast(x AS INT) IS NULL]) = 0
  AND (f[1] IS NULL OR try_cast(f[1] AS BIGINT) IS NOT NULL)
"""

MANIFEST_PASSENGERS = f"SELECT * EXCLUDE (file_name, line_no) FROM ({MANIFEST_RECORDS})"

INFERRED_MANIFEST_TYPES = rf"""
WITH headers AS (
    SELECT unnest(range(1, 13))::INT AS column_no,
        unnest(['PassengerId', 'Survived', 'Pclass', 'Name', 'Sex', 'Age', 'SibSp', 'Parch', 'Ticket', 'Fare',
                'Cabin', 'Embarked']) AS column_name),
kinds AS (
    SELECT column_no,
        CASE WHEN field IS NULL THEN 'missing'
             WHEN regexp_full_match(field, '-?[0-9]{{1,18}}') THEN 'integer'
             WHEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') THEN 'decimal'
             ELSE 'text' END AS kind
    FROM (SELECT unnest(range(1, 13)) AS column_no, unnest(f) AS field FROM ({MANIFEST_FIELDS}))),
counts AS (
    SELECT column_no, column_name,
        count(*) FILTER (kind = 'missing') AS missing_count, count(*) FILTER (kind = 'integer') AS integer_count,
        count(*) FILTER (kind = 'decimal') AS decimal_count, count(*) FILTER (kind = 'text') AS text_count
    FROM headers LEFT JOIN kinds USING (column_no) GROUP BY ALL)
SELECT column_no, column_name,
    CASE WHEN text_count > 0 THEN 'string' WHEN decimal_count > 0 OR integer_count = 0 THEN 'double'
         ELSE 'bigint' END AS inferred_type,
    missing_count, integer_count, decimal_count, text_count
FROM counts
"""

EXPORTED_PASSENGERS = """
SELECT * REPLACE (
    CASE WHEN NOT isnan(age) THEN age END AS age, CASE WHEN NOT isnan(fare) THEN fare END AS fare,
    nullif(full_name, '') AS full_name, nullif(sex, '') AS sex, nullif(ticket, '') AS ticket,
    nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked, nullif(boat, '') AS boat,
    nullif(home_dest, '') AS home_dest)
FROM passengers_train
"""

# Row counts per split and label for a stratified 20% holdout of the `population` relation.
SPLIT_SIZES = """
WITH sizes AS (
    SELECT count(*) FILTER (survived = 0) AS n0, count(*) FILTER (survived = 1) AS n1,
        greatest(n0 + n1, 1) AS n, (n0 + n1 + 4) // 5 AS held_out
    FROM population),
quotas AS (
    SELECT *, held_out * n1 // n + (held_out * n1 % n > held_out * n0 % n)::INT AS test1, held_out - test1 AS test0
    FROM sizes)
SELECT unnest(['train', 'train', 'test', 'test']) AS side, unnest([0, 1, 0, 1]) AS survived,
    unnest([n0 - test0, n1 - test1, test0, test1]) AS passengers
FROM quotas
"""

BUNDLED_SPLIT_SIZES = f"""
WITH population AS ({MANIFEST_RECORDS})
SELECT side, survived, 'bundled' AS source_name, passengers FROM ({SPLIT_SIZES})
"""
