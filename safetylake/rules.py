"""Cleaning rules as data.

Every job takes these as defaults and accepts replacements, so a study with its own
vocabulary or unit catalogue changes a parameter, not code.
"""

from __future__ import annotations

# Header aliases per target field, in priority order. Headers are folded to lower case with
# everything but letters and digits removed before they are compared. The first list of each
# field is the live loader's; the second holds names only the validators accepted, which we
# take at lower priority.
HEADER_ALIASES: dict[str, tuple[list[str], list[str]]] = {
    "subject_id": (
        ["subjectid", "subjid", "usubjid", "participantid", "patientid", "subject", "subj", "id"],
        ["subjectno", "subjectnumber", "subjectcode", "subjectidentifier", "sub", "subjno",
         "participantno", "patientno", "patid", "patient"],
    ),
    "site_id": (
        ["siteid", "siteno", "sitenumber", "centerid", "centreid", "site", "center"],
        ["investigatorsite", "studysite", "location"],
    ),
    "sex": (["sex", "gender", "biologicalsex", "subjectsex"], ["malefemale", "mf"]),
    "dob": (["dob", "dateofbirth", "birthdate", "birthdt"], []),
    "arm": (
        ["arm", "treatmentarm", "studyarm", "armname", "randomizationarm", "randarm", "cohort",
         "group", "treatment"],
        [],
    ),
    "start_date": (
        ["startdate", "studystartdate", "enrollmentdate", "enrolleddate", "firstdosedate",
         "treatmentstartdate", "rfstdtc"],
        ["start", "randomizationdate"],
    ),
    "visitno": (["visitno", "visitnum", "visitnumber", "visitid", "visit"], ["visitname"]),
    "testcode": (
        ["testcode", "lbtestcd", "labtestcode", "analytecode", "testname", "test", "analyte"],
        ["labtest", "testid", "parameter", "parametercd", "paramcd"],
    ),
    "resultvalue": (
        ["resultvalue", "lbresult", "lbres", "resultnumeric", "result", "testresult", "labresult",
         "value", "measurement"],
        ["reading", "resultval", "testvalue", "labvalue"],
    ),
    "units": (["units", "unit", "resultunit", "labunit", "lborresu"], ["uom", "unitofmeasure"]),
    "reflow": (
        ["reflow", "referencelow", "normallow", "lowerlimit", "lbnrlo", "refrangelow"],
        ["lowerref", "lowref"],
    ),
    "refhigh": (
        ["refhigh", "referencehigh", "normalhigh", "upperlimit", "lbnrhi", "refrangehigh"],
        ["upperref", "highref"],
    ),
    "resultdate": (
        ["resultdate", "lbdtc", "testdate", "labdate", "collectiondate", "specimendate"],
        ["date", "testdatetime"],
    ),
    "ae_id": (
        ["aeid", "aeno", "aenumber", "adverseeventid", "aeseq", "eventid", "aerecordid"],
        ["adverseeventno"],
    ),
    "pt_name": (
        ["ptname", "ptterm", "preferredterm", "meddrapt", "meddraterm", "adverseeventterm",
         "aeterm", "term", "eventname"],
        ["ptdescription"],
    ),
    "pt_code": (
        ["ptcode", "meddraptcode", "meddracode", "ptmeddracode", "preferredtermcode", "aeptcode"],
        ["eventcode"],
    ),
    "severity": (
        ["severity", "aeseverity", "severitygrade", "aesev", "intensity", "aeintensity",
         "toxicitygrade", "ctcaegrade", "grade", "sev"],
        [],
    ),
    "related": (
        ["related", "relatedtodrug", "causality", "relationship", "aerelationship",
         "relationshiptotreatment", "treatmentrelated", "drugrelated", "causalityassessment"],
        ["relation", "relatedness", "causal", "studydrug"],
    ),
    "serious": (
        ["serious", "isserious", "saeflag", "sae", "seriousflag", "seriousevent", "seriousness",
         "issae"],
        ["seriousadverseevent", "seriousae", "seriouscriteria"],
    ),
    "ae_start_date": (
        ["aestartdt", "aestartdate", "aeonsetdate", "onsetdate", "eventstartdate", "startdate",
         "aeonsetdt", "aestdt"],
        ["aestart"],
    ),
}

# Bronze fields of each entity, in output order.
ENTITY_FIELDS: dict[str, list[str]] = {
    "subjects": ["subject_id", "site_id", "sex", "dob", "arm", "start_date"],
    "labs": ["subject_id", "visitno", "testcode", "resultvalue", "units", "reflow", "refhigh",
             "resultdate"],
    "aes": ["subject_id", "ae_id", "pt_code", "pt_name", "severity", "related", "serious",
            "ae_start_date"],
}

# Fields a landed file must carry to be loaded at all.
REQUIRED_FIELDS: dict[str, list[str]] = {
    "subjects": ["subject_id"],
    "labs": ["subject_id", "visitno", "testcode", "resultvalue"],
    "aes": ["subject_id", "ae_id", "pt_name", "severity"],
}

# The stricter header audit's required fields. "pt" is satisfied by pt_code or pt_name.
AUDIT_FIELDS: dict[str, list[str]] = {
    "subjects": ["subject_id", "site_id", "sex", "dob", "arm", "start_date"],
    "labs": ["subject_id", "visitno", "testcode", "resultvalue", "units", "resultdate"],
    "aes": ["subject_id", "ae_id", "pt", "severity", "related", "serious", "ae_start_date"],
}
# Substring fallbacks of the audit: a folded header containing any of these words also counts.
AUDIT_SUBSTRINGS: dict[str, list[str]] = {
    "resultvalue": ["result", "value", "test", "lab", "measurement", "reading"],
    "resultdate": ["date", "time", "dt", "when", "collected", "specimen"],
}

# Cells that mean "no value" in landed CSV files (the pandas default NA tokens).
CSV_NA_TOKENS: list[str] = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Text that counts as a missing value when it is the whole (trimmed) cell, compared in lower case.
BLANK_DATE_TOKENS: list[str] = ["", "none", "nan", "null", "nat"]
BLANK_VISIT_TOKENS: list[str] = ["", "none", "nan", "null"]

# Vocabularies. Input is trimmed and upper-cased first.
SEX_CODES: dict[str, str] = {
    "M": "MALE", "MALE": "MALE", "MAN": "MALE", "BOY": "MALE", "1": "MALE",
    "F": "FEMALE", "FEMALE": "FEMALE", "FEM": "FEMALE", "WOMAN": "FEMALE", "WOMEN": "FEMALE",
    "GIRL": "FEMALE", "2": "FEMALE",
}
SERIOUS_CODES: dict[str, str] = {
    "Y": "Y", "YES": "Y", "T": "Y", "TRUE": "Y", "1": "Y",
    "N": "N", "NO": "N", "F": "N", "FALSE": "N", "0": "N",
}
RELATED_CODES: dict[str, str] = {
    "Y": "Y", "YES": "Y", "T": "Y", "TRUE": "Y", "1": "Y", "RELATED": "Y",
    "N": "N", "NO": "N", "F": "N", "FALSE": "N", "0": "N", "UNRELATED": "N",
    "NOT RELATED": "N", "NOT_RELATED": "N",
    "PROBABLE": "PROBABLE", "PROBABLY": "PROBABLE",
    "POSSIBLE": "POSSIBLE", "POSSIBLY": "POSSIBLE", "MAYBE": "POSSIBLE",
    "UNLIKELY": "UNLIKELY",
}
SEVERITY_CODES: dict[str, str] = {
    "MILD": "MILD", "1": "MILD", "GR1": "MILD", "GRADE 1": "MILD", "GRADE I": "MILD",
    "LOW": "MILD",
    "MODERATE": "MODERATE", "2": "MODERATE", "GR2": "MODERATE", "GRADE 2": "MODERATE",
    "GRADE II": "MODERATE", "MOD": "MODERATE", "MED": "MODERATE", "MEDIUM": "MODERATE",
    "SEVERE": "SEVERE", "3": "SEVERE", "4": "SEVERE", "5": "SEVERE", "GR3": "SEVERE",
    "GRADE 3": "SEVERE", "GRADE III": "SEVERE", "GRADE 4": "SEVERE", "GRADE 5": "SEVERE",
    "SEV": "SEVERE", "HIGH": "SEVERE", "LIFE-THREATENING": "SEVERE", "FATAL": "SEVERE",
}
SEVERITY_SCORES: dict[str, int] = {"MILD": 1, "MODERATE": 2, "SEVERE": 3}

# Treatment arms: the first rule whose substring occurs in the upper-cased text wins.
ARM_RULES: list[tuple[str, list[str]]] = [
    ("BLUMETINIB 200MG QD", ["200", "HIGH", "ARM A"]),
    ("BLUMETINIB 100MG QD", ["100", "LOW", "ARM B"]),
    ("PLACEBO", ["PLACEBO", "PBO", "ARM C", "CONTROL"]),
]

# Lab units. Standard unit per test, and for each test the accepted unit keys (trimmed,
# upper-cased, every mu folded to U+00B5) with (factor, operation).
STANDARD_UNITS: dict[str, str] = {
    "WBC": "x10^9/L", "RBC": "x10^12/L", "HGB": "g/dL", "HCT": "%", "PLT": "x10^9/L",
    "NEUT": "x10^9/L", "ALT": "U/L", "AST": "U/L", "ALP": "U/L", "TBILI": "mg/dL",
    "CREAT": "mg/dL", "GLUC": "mg/dL",
}
_ENZYME_UNITS = {
    "U/L": (1.0, "multiply"), "IU/L": (1.0, "multiply"), "U/ML": (1000.0, "multiply"),
    "MU/ML": (1.0, "multiply"), "MU/L": (0.001, "multiply"), "µKAT/L": (60.0, "multiply"),
    "UKAT/L": (60.0, "multiply"), "NKAT/L": (0.06, "multiply"),
}
_CELL_COUNT_UNITS = {
    "X10^9/L": (1.0, "multiply"), "10^9/L": (1.0, "multiply"), "GI/L": (1.0, "multiply"),
    "CELLS/µL": (1000.0, "divide"), "CELLS/UL": (1000.0, "divide"),
    "/µL": (1000.0, "divide"), "/UL": (1000.0, "divide"), "K/UL": (1.0, "multiply"),
    "K/µL": (1.0, "multiply"), "10^3/UL": (1.0, "multiply"), "10^3/µL": (1.0, "multiply"),
}
UNIT_CONVERSIONS: dict[str, dict[str, tuple[float, str]]] = {
    "GLUC": {"MG/DL": (1.0, "multiply"), "MMOL/L": (18.0, "multiply")},
    "CREAT": {"MG/DL": (1.0, "multiply"), "UMOL/L": (88.4, "divide"),
              "µMOL/L": (88.4, "divide"), "MICROMOL/L": (88.4, "divide")},
    "TBILI": {"MG/DL": (1.0, "multiply"), "UMOL/L": (17.1, "divide"),
              "µMOL/L": (17.1, "divide"), "MICROMOL/L": (17.1, "divide")},
    "HGB": {"G/DL": (1.0, "multiply"), "G/L": (10.0, "divide")},
    "HCT": {"%": (1.0, "multiply"), "L/L": (0.01, "divide")},
    "WBC": dict(_CELL_COUNT_UNITS),
    "PLT": dict(_CELL_COUNT_UNITS),
    "NEUT": {"X10^9/L": (1.0, "multiply"), "10^9/L": (1.0, "multiply"),
             "CELLS/µL": (1000.0, "divide"), "CELLS/UL": (1000.0, "divide"),
             "K/UL": (1.0, "multiply"), "K/µL": (1.0, "multiply")},
    "RBC": {"X10^12/L": (1.0, "multiply"), "10^12/L": (1.0, "multiply"), "TI/L": (1.0, "multiply"),
            "M/µL": (1.0, "multiply"), "M/UL": (1.0, "multiply"),
            "10^6/µL": (1.0, "multiply"), "10^6/UL": (1.0, "multiply"),
            "CELLS/µL": (1_000_000.0, "divide"), "CELLS/UL": (1_000_000.0, "divide")},
    "ALT": dict(_ENZYME_UNITS),
    "AST": dict(_ENZYME_UNITS),
    "ALP": dict(_ENZYME_UNITS),
}

# Enzyme unit factors of the alternative lab cleaning, keyed on the unit alone (result in U/L).
ENZYME_UNIT_FACTORS: dict[str, float] = {
    "U/L": 1.0, "IU/L": 1.0, "UNITS/L": 1.0, "U/ML": 1000.0, "IU/ML": 1000.0,
    "U/DL": 10.0, "IU/DL": 10.0,
}

# Date layouts (Spark datetime patterns), tried in this order; the first that reads the whole
# text as a real calendar date wins. M and d take one or two digits, yyyy four; month names
# are English, in any case. The last layout reads the date part of an ISO timestamp.
DATE_LAYOUTS: list[str] = [
    "yyyy-M-d", "d-M-yyyy", "M/d/yyyy", "d/M/yyyy", "yyyy/M/d", "M-d-yyyy", "yyyyMMdd",
    "d-MMM-yyyy", "d-MMMM-yyyy", "MMM d yyyy", "d MMM yyyy", "MMMM d yyyy", "d MMMM yyyy",
    "yyyy-d-M", "d.M.yyyy", "yyyy.M.d", "MMM d, yyyy", "MMMM d, yyyy",
    "yyyy-M-dTHH:mm:ss",
]
MONTH_NAMES: list[str] = [
    "January", "February", "March", "April", "May", "June", "July", "August", "September",
    "October", "November", "December",
]

# Issue reasons, by check.
REASON_NO_SUBJECT = "NULL or empty subject_id"
REASON_SUBJECT_FIELDS: dict[str, str] = {
    "site_id": "NULL or empty site_id",
    "sex": "Unrecognised or NULL sex value",
    "dob": "NULL or unparseable date of birth",
    "start_date": "NULL or unparseable start_date",
    "arm": "Unrecognised or NULL arm value",
}
REASON_NO_TEST = "NULL or empty test_code"
REASON_NO_VALUE = "NULL result_value"
REASON_NEGATIVE_VALUE = "Negative result_value ({}) is invalid"
REASON_UNKNOWN_UNIT = 'Unrecognised unit "{}" for test_code {}'
REASON_NO_RESULT_DATE = "NULL or unparseable result_date"
REASON_NO_TERM = "Both pt_code and pt_name are NULL"
REASON_NO_ONSET = "NULL or unparseable ae_start_date"
REASON_BAD_SEVERITY = 'Unrecognised severity value "{}"'
REASON_BAD_SERIOUS = 'Unrecognised serious flag "{}"'

# Site risk tiers and what monitoring each calls for.
MONITORING_ACTIONS: dict[str, str] = {
    "High": "Immediate Action: Schedule site visit within 2 weeks. Review data quality and "
            "reporting procedures.",
    "Medium": "Monitor Closely: Increase remote monitoring frequency. Review monthly safety reports.",
    "Low": "Continue Monitoring: Maintain standard schedule. Share best practices.",
}

# Labels used by reports.
SOURCE_LABELS: dict[str, str] = {"subjects": "Subjects", "labs": "Labs", "aes": "Adverse Events"}
RISK_LABELS: dict[str, str] = {"HIGH": "High Risk", "MODERATE": "Moderate Risk", "LOW": "Safe"}
