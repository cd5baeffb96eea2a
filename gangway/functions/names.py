"""Title extraction and encoding for passenger names of the form ``Surname, Title. Given``."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, nullif, regexp_extract, when

from gangway.functions.categories import lookup
from gangway.passengers import RARE_TITLE, TITLE_CODES, TITLE_ALIASES

# Captures the text between the first comma not directly followed by a dot and the next dot. The pattern is anchored
# and never backtracks, so matching takes linear time even for a name with thousands of commas.
_TITLE_PATTERN = r"\A(?:[^,]++|,\.)*+,([^.]++)\."

# Characters with the Unicode White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Minimum ages for an adult title in a placeholder name.
_ADULT_MALE_AGE = 15
_ADULT_FEMALE_AGE = 18


def raw_title(name: Column) -> Column:
    """Extract the title and trim surrounding whitespace. Return null if the name has no title."""
    title = nullif(regexp_extract(name, _TITLE_PATTERN, 1), lit(""))
    return btrim(title, lit(_WHITE_SPACE))


def title_group(title: Column) -> Column:
    """Map a raw title to its group (case-sensitive). Unknown or null titles map to ``RARE_TITLE``."""
    alias_to_group = {
        alias: group for group, aliases in TITLE_ALIASES.items() for alias in aliases
    }
    return lookup(title, alias_to_group, RARE_TITLE)


def title_code(group: Column) -> Column:
    """Encode a title group as a numeric model feature."""
    return lookup(group, TITLE_CODES, TITLE_CODES[RARE_TITLE])


def placeholder_name(sex: Column, age: Column) -> Column:
    """Build a name with a title matching sex and age, for sources without names. A null age is treated as adult."""
    male_title = when(age < _ADULT_MALE_AGE, "Master").otherwise("Mr")
    other_title = when(age < _ADULT_FEMALE_AGE, "Miss").otherwise("Mrs")
    title = when(sex == "male", male_title).otherwise(other_title)
    return concat(lit("Doe, "), title, lit(". Placeholder"))
