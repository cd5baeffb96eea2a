"""Passenger schema and constants: column names, types, category codes and model features."""

KEY = "passenger_id"
LABEL = "survived"
LABEL_VALUES = (0, 1)
SEED = 42

# Model features, in the order in which they are indexed and stored.
FEATURES = (
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
    "title",
    "family_size",
    "is_alone",
    "fare_per_person",
)

# Free-text columns, and columns recorded after the voyage that would leak the label.
NON_FEATURE_COLUMNS = ("full_name", "ticket", "cabin", "boat", "body", "home_dest")

MEDIAN_IMPUTED_COLUMNS = ("age", "fare")
MODE_IMPUTED_COLUMNS = ("embarked",)

# Category codes are fixed so that a saved model sees the same encoding on every table.
SEX_CODES = {"male": 0, "female": 1}
PORT_CODES = {"S": 0, "C": 1, "Q": 2}
DEFAULT_PORT_CODE = PORT_CODES["S"]
TITLE_CODES = {"Mr": 1, "Miss": 2, "Mrs": 3, "Master": 4, "Rare": 5}

# Aliases for each title group; any other title maps to RARE_TITLE.
TITLE_ALIASES = {
    "Mr": ("Mr",),
    "Miss": ("Miss", "Mlle", "Ms"),
    "Mrs": ("Mrs", "Mme"),
    "Master": ("Master",),
}
RARE_TITLE = "Rare"

# The manifest schema in file order, as (column name, CSV header, data type).
MANIFEST_FIELDS = (
    ("passenger_id", "PassengerId", "bigint"),
    ("survived", "Survived", "int"),
    ("pclass", "Pclass", "int"),
    ("full_name", "Name", "string"),
    ("sex", "Sex", "string"),
    ("age", "Age", "double"),
    ("sibsp", "SibSp", "int"),
    ("parch", "Parch", "int"),
    ("ticket", "Ticket", "string"),
    ("fare", "Fare", "double"),
    ("cabin", "Cabin", "string"),
    ("embarked", "Embarked", "string"),
)
CSV_HEADERS = {column: header for column, header, _ in MANIFEST_FIELDS}
COLUMN_TYPES = {column: data_type for column, _, data_type in MANIFEST_FIELDS}

# Headers and types of the optional columns present in some passenger lists.
EXTRA_HEADERS = {
    "Boat": "boat",
    "Body": "body",
    "HomeDest": "home_dest",
    "home.dest": "home_dest",
}
EXTRA_TYPES = {"boat": "string", "body": "int", "home_dest": "string"}
