"""Loan application schema, feature spec, value ranges and labelling rules."""

from riskstream.models import FeatureSpec
from riskstream.rules import Rule, Scorecard

HOME_OWNERSHIP = "person_home_ownership"
INTENT = "loan_intent"
PRIOR_DEFAULT = "previous_loan_defaults_on_file"
INCOME = "person_income"
AMOUNT = "loan_amnt"
RATE = "loan_int_rate"
RATIO = "loan_percent_income"

# JSON message fields and their types, in serialization order.
MESSAGE_FIELDS = {
    "timestamp": "string",
    "application_id": "string",
    INCOME: "int",
    HOME_OWNERSHIP: "string",
    AMOUNT: "int",
    INTENT: "string",
    RATE: "double",
    RATIO: "double",
    PRIOR_DEFAULT: "string",
    "label": "int",
}

# Maps each message field to its table column. Only the raw timestamp string is renamed.
RECORD_COLUMNS = {name: name for name in MESSAGE_FIELDS} | {
    "timestamp": "timestamp_text"
}

# Fields the applicant supplies in a request; the publisher adds the rest.
REQUEST_ATTRIBUTES = (INCOME, HOME_OWNERSHIP, AMOUNT, INTENT, RATE, PRIOR_DEFAULT)

FEATURES = FeatureSpec(
    categories=(HOME_OWNERSHIP, INTENT, PRIOR_DEFAULT),
    numbers=(INCOME, AMOUNT, RATE, RATIO),
)

# Categorical values and inclusive numeric ranges generated by the publisher.
CATEGORY_VALUES = {
    HOME_OWNERSHIP: ("RENT", "OWN", "MORTGAGE", "OTHER"),
    INTENT: (
        "PERSONAL",
        "EDUCATION",
        "MEDICAL",
        "VENTURE",
        "HOMEIMPROVEMENT",
        "DEBTCONSOLIDATION",
    ),
    PRIOR_DEFAULT: ("Yes", "No"),
}
NUMBER_RANGES = {INCOME: (12_000, 72_000), AMOUNT: (1_000, 35_000), RATE: (10.0, 20.0)}

# Feature vector size when the data contains exactly the published categorical values.
FULL_WIDTH = sum(len(values) - 1 for values in CATEGORY_VALUES.values()) + len(
    FEATURES.numbers
)

# Risk rules that generate the loan default label, with their points, cutoff and noise.
SCORECARD = Scorecard(
    rules=(
        Rule("previous_default", PRIOR_DEFAULT, "in", ("Yes",), 50),
        Rule("high_ratio", RATIO, "gt", 0.4, 25),
        Rule("high_rate", RATE, "gt", 15, 15),
        Rule("low_income", INCOME, "lt", 30_000, 20),
        Rule("renting", HOME_OWNERSHIP, "in", ("RENT",), 10),
        Rule("risky_intent", INTENT, "in", ("PERSONAL", "MEDICAL"), 5),
    ),
    cutoff=60,
    noise=0.15,
)

# Default micro-batch trigger interval for live streams.
TRIGGER_SECONDS = 30
