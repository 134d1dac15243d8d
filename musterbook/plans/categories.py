"""Build the lookup table for employee category codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring

from musterbook import codes
from musterbook.functions.logic import recode

# Column suffix -> (start position, length, code-to-name mapping).
_CODE_PARTS = {
    "1": (1, 1, codes.CATEGORY_CLASS_NAMES),
    "12": (1, 2, codes.CATEGORY_GROUP_NAMES),
    "3": (3, 1, codes.CATEGORY_TERM_NAMES),
}


def decode_categories(jobs: DataFrame) -> DataFrame:
    """Split each extract's distinct category codes into class, group and term, and add the name of each part."""
    columns = {}
    for suffix, (start, length, names_by_code) in _CODE_PARTS.items():
        code_part = substring("emp_cat_cd", start, length)
        columns |= {
            f"emp_cat_code_{suffix}": code_part,
            f"emp_cat_code_name_{suffix}": recode(code_part, names_by_code),
        }
    return jobs.select("cyear", "emp_cat_cd").dropna().distinct().withColumns(columns)
