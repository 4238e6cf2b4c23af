"""Normalizer settings for the ``claim_rows`` table, which uses one schema for all agencies."""

from backpay.operators.normalize import NormalizerSettings, SourceSpec

CLAIM_COLUMNS = {
    "employer_name": "employer",
    "employer_dba_name": "dba",
    "employer_city": "city",
    "violation_category": "raw_category",
    "case_status": "raw_status",
    "date_opened": "raw_opened",
    "date_paid": "raw_paid_date",
    "date_closed": "raw_closed",
    "amount_claimed": "raw_claimed",
    "amount_assessed": "raw_assessed",
    "amount_paid": "raw_paid",
}
PAID_FLAG = "paid_in_full"

CLAIM_SETTINGS = NormalizerSettings(
    sources={
        "Massachusetts": SourceSpec(
            CLAIM_COLUMNS, split_categories=True, delimiter=",", paid_flag=PAID_FLAG
        ),
        "Nebraska": SourceSpec(CLAIM_COLUMNS, paid_flag=PAID_FLAG),
        "New York": SourceSpec(CLAIM_COLUMNS, split_categories=True, delimiter=","),
    },
    default=SourceSpec(CLAIM_COLUMNS),
)
