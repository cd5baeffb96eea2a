"""Generate small test tables that cover edge cases. All data, including the malformed CSV lines, is synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from gangway.passengers import FEATURES

INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
FLAG = pa.bool_()
TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
START_TIME = datetime(2026, 3, 2, tzinfo=timezone.utc)
INT_MAX = 2**31 - 1
NON_FINITE = [None, math.nan, math.inf, -math.inf]
MODELS = ["RandomForest", "GradientBoosting", "LogisticRegression"]

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "NA",
        "null",
        " padded ",
        "tab\t",
        "back\\slash\\",
        '\\"',
        '"',
        '""',
        'a "b" c',
        ",",
        "#hash",
    ],
    *[
        "two\nlines",
        "two\r\nlines",
        "return\r",
        "\n",
        "nul\0",
        "\N{ZERO WIDTH NO-BREAK SPACE}mark",
        "\N{SHIP}",
        "ÿ",
    ],
]
EDGE_CASE_NAMES = [
    *EDGE_CASE_TEXTS,
    *[
        "A, Jr, Mr. B",
        "A,Mlle. B",
        "A,. B, Mme. C",
        "A, . B",
        "A, mr. B",
        "A. B, Ms",
        "A,\N{NO-BREAK SPACE}Mrs\t. B",
    ],
    *[
        "A,\nMaster\n. B",
        "A, the Countess. B",
        "A,, Mr. B",
        "A, \N{SHIP}. B",
        "A, \N{FULLWIDTH TILDE}. B",
        "x," * 3000,
    ],
]
BAD_NUMBERS = ["1e3", ".5", "5.", "+5", " 5", "5\n", "inf", "\N{DEVANAGARI DIGIT ONE}"]
EDGE_CASE_LINES = [
    *[
        None,
        "",
        " ",
        ",,,,,,,,,,,",
        ",,,,,,,,,,,,",
        ",,,,,,,,,,",
        '"",NA,N/A,NaN,null,None,"NA",,,,,',
        "PassengerId,x",
    ],
    '1,1,1,"cut, Mr. short',
    "2,1,1,Lost, Mr. Quotes,male,1,0,0,T,1,,S",
    '3,1,1,stray"quote,male,1,0,0,T,1,,S',
    '4,1,1,"closed"early,male,1,0,0,T,1,,S',
    '5,1,1, "padded",male,1,0,0,T,1,,S',
    '"6","1","1","A, Mr. ""B""","male","1.5","0","0","\\","2","""","S"',
    "007,0,-0,n,female,-1,00,0,T,12345678901234567890.5,,Q",
    "8,1.0,1,n,male,1,0,0,T,1,,S",
    "9,1,2147483648,n,male,1,0,0,T,1,,S",
    "9223372036854775807,1,-2147483648,n,male,1,0,0,T,1,,S",
    "9223372036854775808,1,1,n,male,1,0,0,T,1,,S",
    *(f"10,1,1,n,male,{age},0,0,T,1,,S" for age in BAD_NUMBERS),
    '11,0,3,"' + 'x"",' * 4000 + '",male,1,0,0,T,1,,S\r',
]


class _ColumnGenerator:
    """Generate random columns in which about 15% of the values are edge cases."""

    def __init__(self, rows):
        self.rows = rows
        self.random = random.Random(rows)

    def column(self, data_type, typical_values, edge_cases=(None,)):
        pools = (
            edge_cases if edge_cases and self.random.random() < 0.15 else typical_values
            for _ in range(self.rows)
        )
        return pa.array([self.random.choice(pool) for pool in pools], data_type)

    def keys(self):
        boundary_values = [-(2**63), 2**63 - 1, 0]
        return pa.array(
            (boundary_values + self.random.sample(range(1, 10**6), self.rows))[
                : self.rows
            ],
            LONG,
        )

    def times(self):
        recent_timestamps = [
            START_TIME + timedelta(minutes=30 * step) for step in range(150)
        ]
        old_timestamps = [
            START_TIME - timedelta(days=400),
            datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc),
        ]
        return self.column(TIMESTAMP_TYPE, recent_timestamps, old_timestamps)

    def with_copies(self, columns):
        rows = pa.table(columns)
        return pa.concat_tables(
            [rows, rows.slice(0, self.rows // 5), *[rows.slice(0, 1)] * 50]
        )

    def person(self):
        fares = [step / 1e4 for step in range(1, 10**6, 997)]
        return {
            "pclass": self.column(INT, [1, 2, 3], [None, 0, -7, 40]),
            "sex": self.column(TEXT, ["male", "female"], [None, "", "Male", " female"]),
            "age": self.column(
                DOUBLE,
                [step / 2 for step in range(160)],
                [*NON_FINITE, -0.0, 1e-7, 14.999, 250.0],
            ),
            "sibsp": self.column(INT, [0, 0, 1, 3], [None, -1, -5, INT_MAX]),
            "parch": self.column(INT, [0, 0, 1, 4], [None, 0, 0, INT_MAX]),
            "fare": self.column(DOUBLE, fares, [*NON_FINITE, 0.0, -900.0, 1e4 / 3]),
            "embarked": self.column(
                TEXT, ["S", "C", "C", "Q"], [None, None, "", "c", "Q "]
            ),
        }

    def passengers(self):
        base_columns = self.person()
        return pa.table(
            {
                "passenger_id": self.keys(),
                "survived": self.column(INT, [0, 1], [None, 9, -1]),
                "pclass": base_columns["pclass"],
                "full_name": self.column(
                    TEXT, ["A, Mr. B", "A, Miss. B", "A, Master. B", *EDGE_CASE_NAMES]
                ),
                **{
                    name: base_columns[name]
                    for name in ("sex", "age", "sibsp", "parch")
                },
                "ticket": self.column(
                    TEXT,
                    ["BLOCK"] * 30 + [str(number) for number in range(60)],
                    EDGE_CASE_TEXTS,
                ),
                "fare": base_columns["fare"],
                "cabin": self.column(TEXT, [None], EDGE_CASE_TEXTS),
                "embarked": base_columns["embarked"],
                "boat": self.column(TEXT, [None]),
                "body": self.column(INT, [None]),
                "home_dest": self.column(TEXT, EDGE_CASE_TEXTS),
            }
        )

    def source(self):
        extra_columns = {
            name: (
                self.column(FLAG, [True, False])
                if name in ("adult_male", "alone")
                else self.column(TEXT, EDGE_CASE_TEXTS)
            )
            for name in (
                "class_name",
                "who",
                "adult_male",
                "deck",
                "embark_town",
                "alive",
                "alone",
            )
        }
        label = self.column(DOUBLE, [0.0, 1.0], [*NON_FINITE, 0.5, 9.0])
        return self.with_copies({"survived": label, **self.person(), **extra_columns})

    def manifest_lines(self):
        valid_lines = [
            f'{number},{number % 2},{number % 3 + 1},"A, Mrs. B",female,{number % 70 or ""},1,0,T,{number}.25,,C'
            for number in range(len(EDGE_CASE_LINES))
        ]
        return pa.table(
            {
                "file_name": self.column(TEXT, ["a.csv", "b.csv"], None),
                "line_no": pa.array(range(1, self.rows + 1), LONG),
                "line_text": self.column(TEXT, valid_lines + EDGE_CASE_LINES, None),
            }
        )

    def requests(self):
        return self.with_copies(
            {
                "request_id": self.keys(),
                "session_id": self.column(LONG, [1] * 40 + list(range(-40, 40))),
                "requested_at": self.times(),
                "received_at": self.times(),
                "pclass": self.column(INT, [1, 2, 3], [None, 0, 1, 4]),
                "sex": self.column(TEXT, ["Male", "Female"], [None, "male", "Male"]),
                "age": self.column(INT, range(81), [None, -1, 0, 80, 81]),
                "sibsp": self.column(INT, range(9), [None, -1, 8, INT_MAX]),
                "parch": self.column(INT, range(7), [None, 6, 7, INT_MAX]),
                "fare": self.column(
                    DOUBLE, [0.0, 7.5, 32.0, 520.0], [*NON_FINITE, -0.5, 520.001, -0.0]
                ),
                "embarked": self.column(
                    TEXT,
                    ["Southampton (S)", "Cherbourg (C)", "Queenstown (Q)"],
                    [None, "S"],
                ),
                "title": self.column(
                    TEXT, ["Mr", "Miss", "Mrs", "Master", "Rare"], [None, "Dr", "Mr"]
                ),
            }
        )

    def predictions(self):
        return {
            "run_id": self.column(LONG, [1, 1, 2], range(3, 40)),
            "model_name": self.column(TEXT, MODELS, ["", "randomforest", "Zeta"]),
            "survived": self.column(INT, [0, 1], [None, 9]),
            "predicted": self.column(INT, [0, 1], [None, -1]),
        }

    def holdout_predictions(self):
        scores = [step / 50 for step in range(51)]
        return self.with_copies(
            {
                **self.predictions(),
                "scored_at": self.times(),
                "sex": self.column(TEXT, ["male", "female"], [None, ""]),
                "pclass": self.column(INT, [1, 2]),
                "probability": self.column(
                    DOUBLE, scores, [*NON_FINITE, -0.0, -3.0, 1e300]
                ),
            }
        )

    def fold_predictions(self):
        folds = self.column(INT, range(5), [-1, 11])
        return self.with_copies(
            {**self.predictions(), "fold": folds, "case_id": self.keys()}
        )

    def tree_nodes(self, model_name, tree_no, node_no, sample_count, depth):
        """Yield the nodes of an unbalanced tree with a few nulls. Some scaled feature values equal the thresholds exactly."""
        is_split_node = depth > 0 and (node_no < 4 or self.random.random() < 0.8)
        yield {
            "model_name": model_name,
            "tree_no": tree_no,
            "node_no": node_no,
            "feature": (
                self.random.choice([*FEATURES[:-2] * 3, None])
                if is_split_node
                else None
            ),
            "threshold": (
                self.random.choice([-0.5, 0.0, 0.5, 1.0, 12.0, None])
                if is_split_node
                else None
            ),
            "node_value": self.random.random()
            - (0.5 if model_name == "GradientBoosting" else 0),
            "sample_count": sample_count,
            "impurity": (depth + self.random.random()) / 32,
        }
        if is_split_node:
            yield from self.tree_nodes(
                model_name, tree_no, 2 * node_no, sample_count // 3, depth - 1
            )
            yield from self.tree_nodes(
                model_name,
                tree_no,
                2 * node_no + 1,
                sample_count - sample_count // 3,
                depth - 1,
            )

    def saved_tables(self):
        nodes = [
            node
            for model_name in MODELS[:2]
            for tree_no, depth in enumerate([0, 1, 3, 6, 11], start=1)
            for node in self.tree_nodes(model_name, tree_no, 1, 10**6, depth)
        ]
        scaler = {
            "feature": FEATURES[::-1],
            "feature_no": range(11, 0, -1),
            "center": [1.0] * 11,
            "spread": [2.0] * 11,
        }
        models = {
            "model_name": MODELS,
            "intercept": [0, -0.2, 0.3],
            "learning_rate": [0, 0.7, 0],
            "coefficients": [
                [],
                [],
                [self.random.uniform(-0.1, 0.1) for _ in FEATURES],
            ],
        }
        return {
            "saved_scaler": pa.table(scaler),
            "saved_models": pa.table(models),
            "saved_tree_nodes": pa.Table.from_pylist(nodes),
        }


def write_test_tables(data_dir, rows):
    """Write all tables with about ``rows`` rows each and return the directory path. Model tables are never empty."""
    generator = _ColumnGenerator(rows)
    tables = {
        "passengers_train": generator.passengers(),
        "passengers_test": generator.passengers(),
        "passengers_unlabeled": generator.passengers().drop_columns(
            ["survived", "boat", "body"]
        ),
        "source_passengers": generator.source(),
        "manifest_lines": generator.manifest_lines(),
        "score_requests": generator.requests(),
        "holdout_predictions": generator.holdout_predictions(),
        "fold_predictions": generator.fold_predictions(),
        **generator.saved_tables(),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
