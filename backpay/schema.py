"""The canonical violations schema: columns, types and allowed values."""

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 50 states. The District of Columbia and the territories are not covered.
STATES = (
    "Alabama",
    "Alaska",
    "Arizona",
    "Arkansas",
    "California",
    "Colorado",
    "Connecticut",
    "Delaware",
    "Florida",
    "Georgia",
    "Hawaii",
    "Idaho",
    "Illinois",
    "Indiana",
    "Iowa",
    "Kansas",
    "Kentucky",
    "Louisiana",
    "Maine",
    "Maryland",
    "Massachusetts",
    "Michigan",
    "Minnesota",
    "Mississippi",
    "Missouri",
    "Montana",
    "Nebraska",
    "Nevada",
    "New Hampshire",
    "New Jersey",
    "New Mexico",
    "New York",
    "North Carolina",
    "North Dakota",
    "Ohio",
    "Oklahoma",
    "Oregon",
    "Pennsylvania",
    "Rhode Island",
    "South Carolina",
    "South Dakota",
    "Tennessee",
    "Texas",
    "Utah",
    "Vermont",
    "Virginia",
    "Washington",
    "West Virginia",
    "Wisconsin",
    "Wyoming",
)

# Violation categories.
CATEGORIES = (
    "minimum wage",
    "prevailing wage",
    "tips",
    "deductions",
    "overtime",
    "breaks",
    "unpaid wages",
    "benefits",
)

# Case statuses: incomplete (no award), final (awarded), and "closed" (outcome unknown).
INCOMPLETE_STATUSES = (
    "open",
    "dismissed",
    "withdrawn",
    "pending appeal",
    "overturned",
    "amount exceeds statutory limit",
)
FINAL_STATUSES = ("pending enforcement", "affirmed", "claimant_won", "paid")
STATUSES = (*INCOMPLETE_STATUSES, *FINAL_STATUSES, "closed")

VOCABULARIES = {
    "state_name": STATES,
    "violation_category": CATEGORIES,
    "case_status": STATUSES,
}

ID_COLUMNS = ("case_uuid", "violation_uuid")
REQUIRED_COLUMNS = (*ID_COLUMNS, "state_name")
EMPLOYER_COLUMNS = ("employer_name", "employer_dba_name", "employer_city")
LABEL_COLUMNS = ("violation_category", "case_status")
TEXT_COLUMNS = (*REQUIRED_COLUMNS, *EMPLOYER_COLUMNS, *LABEL_COLUMNS)
DATE_COLUMNS = ("date_opened", "date_paid", "date_closed")
AMOUNT_COLUMNS = ("amount_claimed", "amount_assessed", "amount_paid")

# Columns an agency can report. The IDs and the state are added by the pipeline.
REPORTED_COLUMNS = (*EMPLOYER_COLUMNS, *LABEL_COLUMNS, *DATE_COLUMNS, *AMOUNT_COLUMNS)
CANONICAL_COLUMNS = (*REQUIRED_COLUMNS, *REPORTED_COLUMNS)

CANONICAL_SCHEMA = StructType(
    [StructField(name, StringType()) for name in TEXT_COLUMNS]
    + [StructField(name, TimestampNTZType()) for name in DATE_COLUMNS]
    + [StructField(name, DoubleType()) for name in AMOUNT_COLUMNS]
)

# The four columns that enrichment adds.
WON_COLUMN = "case_decided_in_favor_of_claimant"
REASON_COLUMN = "case_decided_in_favor_of_claimant_reason"
OWED_COLUMN = "overall_case_amount"
DURATION_COLUMN = "case_duration"
