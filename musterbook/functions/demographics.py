"""Age, citizenship, gender, ethnicity and name columns in their published format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    datediff,
    get,
    isnull,
    lit,
    when,
)

from musterbook import codes
from musterbook.functions.dates import extract_year_date
from musterbook.functions.logic import recode
from musterbook.rules import Rules

DEMOGRAPHIC_COLUMNS = (
    "age",
    "citizen",
    "gender",
    "ethnic",
    "ethnic1",
    "ethnic2",
    "ethnic3",
    "ethnic4",
    "ethnic5",
    "name",
    "lst_fst_mid_name",
)

# Every character with the Unicode White_Space property.
_WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))
_RACE_SLOTS = range(1, 6)


def demographic_columns(rules: Rules) -> dict[str, Column]:
    """Derive ``DEMOGRAPHIC_COLUMNS`` from the columns of the person table."""
    return {
        "age": datediff(extract_year_date(*rules.age_day), "birth_date")
        / rules.days_per_year,
        "citizen": recode(
            "res_status_cd", codes.CITIZENSHIPS, codes.DEFAULT_CITIZENSHIP
        ),
        "gender": recode("gndr_cd", codes.GENDERS, codes.DEFAULT_GENDER),
        **_ethnic_codes(rules),
        **_name_columns(rules),
    }


def _ethnic_codes(rules: Rules) -> dict[str, Column]:
    """Return the ``ethnic*`` columns: the ethnicity code, if reported, followed by the race codes."""
    ethnicity = recode("ethnc_cd", codes.ETHNICITIES)
    races = [recode(f"racial_cat_cd_{slot}", codes.RACES) for slot in _RACE_SLOTS]
    code_array = when(ethnicity.isNull(), array(*races)).otherwise(
        array(ethnicity, *races)
    )
    return {
        "ethnic": coalesce(get(code_array, 0), lit(rules.unknown_ethnicity)),
        **{f"ethnic{slot}": get(code_array, slot) for slot in _RACE_SLOTS},
    }


def _name_columns(rules: Rules) -> dict[str, Column]:
    """Format names as 'Last, First' and 'Last, First Middle'. The short form leaves the first name untrimmed."""
    last, first, middle = (
        btrim(part, lit(_WHITE_SPACE)) for part in ("lst_nm", "fst_nm", "mid_nm")
    )
    short_name = concat(last, lit(", "), "fst_nm")
    if not rules.name_needs_first_name:
        short_name = coalesce(short_name, last)
    full_name = concat(last, lit(", "), first, lit(" "), middle)
    return {
        "name": short_name,
        "lst_fst_mid_name": when(isnull("mid_nm"), short_name).otherwise(full_name),
    }
