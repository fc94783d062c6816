"""Fixed classification rules for registry text.

Every value here defines a published label, rank or band, so they are kept
as plain data in one place and turned into Spark expressions elsewhere.
"""

from __future__ import annotations

# Cell values that the registry export uses to mean "missing".
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Columns a trial must have to be analysed at all.
CORE_COLUMNS = (
    "sponsor", "phases", "funder_type", "study_type",
    "start_date", "completion_date", "enrollment",
)

# Average days per month used to turn a date span into months.
DAYS_PER_MONTH = 30.44

# Raw phase code -> (label, ordinal rank). Anything else is Unknown, rank 0.
PHASES = {
    "PHASE1": ("Phase 1", 1.0),
    "EARLY_PHASE1": ("Phase 1", 1.0),
    "PHASE1|PHASE2": ("Phase 1/2", 1.5),
    "PHASE2": ("Phase 2", 2.0),
    "PHASE2|PHASE3": ("Phase 2/3", 2.5),
    "PHASE3": ("Phase 3", 3.0),
    "PHASE4": ("Phase 4", 4.0),
}
UNKNOWN_PHASE = "Unknown"

# Development phases in funnel / report order; Unknown comes last where shown.
PHASE_ORDER = ("Phase 1", "Phase 1/2", "Phase 2", "Phase 2/3", "Phase 3", "Phase 4")

# Raw status code -> label. Any other status has no label.
STATUSES = {
    "COMPLETED": "Completed",
    "TERMINATED": "Terminated",
    "ACTIVE_NOT_RECRUITING": "Active",
    "UNKNOWN": "Unknown",
}

# Intervention keywords searched in upper-cased text; the first found wins.
INTERVENTION_TYPES = ("BIOLOGICAL", "DRUG", "DEVICE", "PROCEDURE", "BEHAVIORAL", "DIETARY")
OTHER_INTERVENTION = "OTHER"

# Masking keywords, strongest first, with their ordinal rank; none found is NONE, 0.
MASKING_LEVELS = (("QUADRUPLE", 4), ("TRIPLE", 3), ("DOUBLE", 2), ("SINGLE", 1))
NO_MASKING = "NONE"

# Allocation labels: null design, non-randomized, randomized, anything else.
ALLOCATION_UNKNOWN = "UNKNOWN"
ALLOCATION_NON_RANDOMIZED = "NON_RANDOMIZED"
ALLOCATION_RANDOMIZED = "RANDOMIZED"
ALLOCATION_OTHER = "NA"

# Medical domains in priority order with their lower-case condition keywords.
MEDICAL_DOMAINS = (
    ("Oncology", ("cancer", "tumor", "carcinoma", "lymphoma", "leukemia",
                  "melanoma", "glioma", "sarcoma", "myeloma", "neoplasm")),
    ("Infectious", ("infection", "hiv", "covid", "influenza", "hepatitis",
                    "malaria", "tuberculosis", "bacterial", "viral", "candida")),
    ("Cardiovascular", ("heart", "cardiac", "hypertension", "coronary", "arrhythmia",
                        "stroke", "vascular", "atherosclerosis")),
    ("Neurology", ("alzheimer", "parkinson", "epilepsy", "multiple sclerosis",
                   "neurological", "dementia", "migraine", "autism")),
    ("Immunology", ("autoimmune", "lupus", "rheumatoid", "crohn", "psoriasis",
                    "inflammatory bowel", "allergy", "immunology")),
    ("Endocrinology", ("diabetes", "obesity", "thyroid", "metabolic", "insulin",
                       "endocrine")),
    ("Respiratory", ("asthma", "copd", "lung", "pulmonary", "respiratory",
                     "bronchitis")),
    ("Healthy", ("healthy", "volunteer")),
)
OTHER_DOMAIN = "Other"

# Funder type -> ordinal rank; anything else ranks 0.
FUNDER_RANKS = {
    "INDUSTRY": 3,
    "NIH": 2, "FED": 2, "OTHER_GOV": 2,
    "NETWORK": 1, "OTHER": 1,
}

# First year of the modern registry; features count years from it.
BASE_YEAR = 2005

# Risk bands on a termination probability: (upper bound, trial label, service label).
RISK_BANDS = (
    (0.20, "Low Risk", "LOW"),
    (0.40, "Moderate Risk", "MODERATE"),
)
HIGH_RISK_LABEL = "High Risk"
HIGH_RISK_LEVEL = "HIGH"

# What the scoring service recommends for each risk level.
RECOMMENDATIONS = {
    "LOW": "Trial profile is similar to historically successful trials. "
           "Standard monitoring recommended.",
    "MODERATE": "Some risk factors detected. "
                "Consider reviewing protocol design and enrollment projections.",
    "HIGH": "High failure risk detected. "
            "Recommend detailed protocol review and contingency planning.",
}

# Model features in their fixed order.
FEATURE_ORDER = (
    "phase_rank", "log_enrollment", "duration_months", "sponsor_size",
    "sponsor_hist_fail_rate", "funder_rank", "masking_rank", "is_randomized",
    "intervention_code", "domain_code", "years_since_2005",
)

# Scoring request fields in check order: (field, kind, lower, lower inclusive, upper).
# kind is "number", "integer" or "string"; None means unbounded.
REQUEST_FIELDS = (
    ("phase_rank", "number", 0.0, True, 4.0),
    ("log_enrollment", "number", 0.0, True, None),
    ("duration_months", "number", 0.0, False, None),
    ("sponsor_size", "integer", 1, True, None),
    ("sponsor_hist_fail_rate", "number", 0.0, True, 1.0),
    ("funder_rank", "integer", 0, True, 3),
    ("masking_rank", "integer", 0, True, 4),
    ("is_randomized", "integer", 0, True, 1),
    ("years_since_2005", "integer", 0, True, None),
    ("intervention_type", "string", None, True, None),
    ("medical_domain", "string", None, True, None),
)
