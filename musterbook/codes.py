"""Personnel warehouse code lists and lookup tables for the published schemas."""

from datetime import date
from decimal import Decimal

# Month and day of the annual workforce census.
CENSUS_DAY = (10, 1)

# Sentinel values that the warehouse stores instead of null.
OPEN_END = date(9999, 12, 31)
CONTINUING_APPOINTMENT = date(1900, 1, 1)
NO_POSITION = 99999999
NO_VESTING_MIN_YEAR = 2900

# Source record types.
BASE_SALARY = "0"
BOOKED_COST = "DIST"
PERSONNEL_STRUCTURE = "HR"
REPORTING_LINE_STRUCTURE = "RTHR"
MAJOR_UNIT = "MAU"
DEPARTMENT = "DP"

# Personnel actions, the resulting statuses, and leave reasons for long-term disability.
HIRE_ACTION = "ZA"
PROMOTION_ACTION = "ZP"
LEAVE_ACTION = "ZQ"
ON_LEAVE = "1"
ACTIVE = "3"
EMPLOYED_STATUSES = (ON_LEAVE, ACTIVE)
DISABILITY_REASONS = ("6", "8")

# Employee classes: the first character of an employee category code.
ACADEMIC_CLASS = "F"
STAFF_CLASS = "S"
GRADUATE_CLASS = "G"
CENSUS_CLASSES = (ACADEMIC_CLASS, STAFF_CLASS, GRADUATE_CLASS)

# Employee groups and subgroups.
NO_PAY_GROUP = "5"
TEMPORARY_SUBGROUPS = ("AC", "AW")
NON_ACADEMIC_SUBGROUPS = ("AT", "AS", "B4", "AC", "A1", "AW", "AD", "AX", "B7", "B8")

# Subgroup to appointment basis: annual (AN) or academic year (AY).
APPOINTMENT_BASES = {"AN": "AN", "AO": "AN", "AQ": "AN", "AP": "AY", "AR": "AY"}

# Tenure-system academic statuses, and the suffix shared by fixed-term statuses.
TENURE_STATUSES = ("TENR", "TPRO")
FIXED_TERM_SUFFIX = "E"

# The six published employee categories.
GRADUATE_ASSISTANT = "Grad Asst"
SUPPORT_STAFF = "Non Acad"
TENURE_SYSTEM = "Tenure Sys"
FIXED_TERM_FACULTY = "Fix Fac"
CONTINUING_STAFF = "Cont Staff"
FIXED_TERM_STAFF = "Fix Staff"

# Employee category to the prefix of its FTE columns.
FTE_COLUMN_PREFIXES = {
    GRADUATE_ASSISTANT: "ga",
    TENURE_SYSTEM: "ts",
    FIXED_TERM_FACULTY: "or",
    FIXED_TERM_STAFF: "fts",
    CONTINUING_STAFF: "cs",
    SUPPORT_STAFF: "fy",
}

# Category codes eligible as fixed-term faculty, under the published and the competing definition.
FIXED_TERM_FACULTY_CODES = ("FMM", "FFF", "FXE", "FHF", "FFT")
COMPETING_FIXED_TERM_FACULTY_CODES = ("FMM", "FFF", "FXE", "FHF", "FNF")

# Academic ranks, their names and their pay codes.
LECTURER, INSTRUCTOR, ASSISTANT_PROFESSOR, ASSOCIATE_PROFESSOR, PROFESSOR = range(5)
RANK_NAMES = {
    INSTRUCTOR: "Instructor",
    ASSISTANT_PROFESSOR: "Asst Professor",
    ASSOCIATE_PROFESSOR: "Assoc Professor",
    PROFESSOR: "Professor",
}
RANK_PAY_CODES = {
    INSTRUCTOR: "DD00",
    ASSISTANT_PROFESSOR: "CC00",
    ASSOCIATE_PROFESSOR: "BB00",
    PROFESSOR: "AA00",
}

# Regex patterns used to derive the rank when an extract has no rank codes. The first match wins.
RANK_PATTERNS = (
    ("PROFESSORIAL", None),
    ("ASSISTANT INSTRUCTOR", None),
    ("INSTRUCTOR", INSTRUCTOR),
    ("ASSISTANT PROFESSOR", ASSISTANT_PROFESSOR),
    ("ASSOCIATE PROFESSOR", ASSOCIATE_PROFESSOR),
    ("PROFESSOR", PROFESSOR),
)
JOB_TITLE_RANK_PATTERNS = (*RANK_PATTERNS, (r"PROF,|PROF-|PROF\z", PROFESSOR))
ASSIGNMENT_NAME_RANK_PATTERNS = (*RANK_PATTERNS, (r"\APROF", PROFESSOR))

# Job codes ranked as professor in a given extract year, regardless of job title.
PROFESSOR_JOBS_BY_YEAR = {2011: ("20001600", "20001601")}

# Additional assignment types that confer no rank.
UNRANKED_ASSIGNMENT_TYPES = ("2", "3", "4", "8", "9", "A", "B")

# Continuing appointment systems: class letter, continuing statuses, fixed-term category codes.
APPOINTMENT_SYSTEMS = (
    ("L", ("CLIB", "CPLB"), ("FLF",)),
    ("M", ("CEXT", "CPEX"), ("FEF",)),
    ("N", ("CNSC", "CPNS"), ("FNF",)),
    ("S", ("CPSP", "CSPC"), ("FSF",)),
    ("U", ("COTR",), ()),
)

# Pay codes for academic jobs, keyed by job title substring, category or appointment class.
POSTDOC_PAY_CODES = {"Post": "XPF0"}
MANAGEMENT_PAY_CODES = {"FX": "0000", "FM": "0000"}
SPECIALIST_PAY_CODES = {
    "- Advisor": "SSA0",
    "- Curric": "SSC0",
    "- Outreach": "SSP0",
    "- Research": "SSR0",
    "- Teacher": "SST0",
}
EXTENSION_PAY_CODES = {"MT": "MU00", "MW": "MU00"}
LIBRARIAN_PAY_CODES = {"FLF": "LLD0", "FLC": "LLD0"}
LABORATORY_PAY_CODES = {"NT": "NEC0", "NW": "NEC0"}
OTHER_TITLE_PAY_CODES = {
    "Coach": "VJ00",
    "Athlet": "VJ00",
    "Lectur": "TL00",
    "Intern-": "Ul00",
    "Resident-": "UR00",
    "Scholar-": "UVSV",
    "Assistant Instructor": "TA00",
    "Research Associate": "URA0",
}
DEFAULT_PAY_CODE = "YZ00"

# Staff categories whose published group is not their last character.
STAFF_GROUP_EXCEPTIONS = {"SZ": "E"}

# Lower bounds of age bands 2 through 8.
AGE_BAND_STARTS = (35, 40, 45, 50, 55, 60, 65)

# Warehouse codes to published demographic codes.
CITIZENSHIPS = {"C": "1", "N": "3", "S": "2", "T": "2", "A": "2"}
DEFAULT_CITIZENSHIP = "1"
GENDERS = {"1": "M", "2": "F"}
DEFAULT_GENDER = "M"
ETHNICITIES = {"E1": "3"}
RACES = {"R1": "4", "R2": "7", "R3": "1", "R4": "6", "R5": "5"}

# Certificate code to published degree code.
DEGREES = {
    "07": "S0",
    "08": "U0",
    "10": "V0",
    "12": "L0",
    "15": "N0",
    "20": "Y0",
    "24": "M0",
    "28": "H0",
    "32": "R0",
    "34": "F0",
    "36": "W0",
    "38": "Z0",
    "44": "X0",
    "46": "I0",
    "50": "Q0",
    "65": "J0",
    "66": "B0",
    "82": "C0",
    "86": "A0",
    "92": "K0",
    "98": "D0",
    "99": "P0",
}

# Fund prefix to published fund type and to staff FTE column. The longest matching prefix wins.
FUND_TYPES = {"MSG": "1", "MSR": "2", "MSD": "3", "MSDC": "5", "MSX": "4", "MSA": "9"}
OTHER_FUND_TYPE = "5"
FUND_SOURCES = {
    "MSG": "fte_gf",
    "MSR": "fte_erf",
    "MSD": "fte_des",
    "MSDC": None,
    "MSX": "fte_aux",
    "MSP": "fte_oth",
    "MSL": "fte_oth",
}
GENERAL_FUND_GROUP = "GF"

# Support staff on this auxiliary fund are paid partly from the general fund; the share depends on their org.
SHARED_FUND = "MSXC023271"
SHARED_FUND_GENERAL_SHARE = Decimal("0.7")
SHARED_FUND_GENERAL_SHARE_BY_ORG = {"10070386": Decimal("0.5")}

# Labels for the parts of an employee category code: first character, first two characters and third character.
CATEGORY_CLASS_NAMES = {
    "D": "Student",
    "F": "Faculty and Academic Staff",
    "G": "Graduate Assistant",
    "S": "Support Staff",
    "T": "Temporary On Call",
}
CATEGORY_GROUP_NAMES = {
    "D": "Student",
    "FE": "Extension Academic",
    "FF": "Faculty",
    "FH": "Research",
    "FL": "Librarian",
    "FM": "Academic",
    "FN": "NSCL",
    "FR": "Other",
    "FS": "Specialist",
    "FT": "Other Title",
    "FX": "Executive Management",
    "G": "Grad Asst",
    "S1": "Service-Maintenance",
    "S2": "Stage Managers",
    "S5": "Operating Engineers",
    "S9": "Skilled Trades",
    "SC": "Clerical/Technical",
    "SE": "Extension Support",
    "SF": "Police",
    "SK": "Sergeants",
    "SN": "Nurses",
    "SP": "Professional",
    "SR": "Residence Life",
    "SS": "Supervisory",
    "SX": "Confidential",
    "SZ": "Off Campus Supervisory",
    "T0": "Support Staff Temp/On Call",
    "TF": "Academic On Call",
    "TM": "Support Staff Monthly On Call",
    "TS": "Support Staff On Call",
    "TV": "Support Staff Variable On Call",
}
CATEGORY_TERM_NAMES = {
    "C": "Continuing System",
    "E": "Executive Management",
    "F": "Fixed Term",
    "M": "Management",
    "T": "Tenure System",
    "9": "Additional",
}
