"""Column expressions for dates, ranks, text rules and labels.

All are built from native Spark SQL functions so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialscope.functions import rules

_DAY_FIRST = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def null_token(c) -> Column:
    """A string cell equal to one of the export's missing-value tokens becomes null."""
    c = _col(c)
    return F.when(~c.isin(*rules.NULL_TOKENS), c)


def nan_to_null(c) -> Column:
    """NaN becomes null, so that comparisons treat it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def parse_date(c) -> Column:
    """Day-first ``d-M-yyyy`` date; any other shape or an impossible date is null."""
    c = _col(c)
    return F.when(c.rlike(_DAY_FIRST), F.try_to_date(c, "d-M-yyyy"))


def round_half_even(c, digits: int) -> Column:
    """Scale, round half to even on the scaled binary value, scale back."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale


def duration_months(start, end) -> Column:
    """Months between two dates: days / 30.44, rounded to one decimal."""
    days = F.datediff(_col(end), _col(start)).cast("double")
    return round_half_even(days / rules.DAYS_PER_MONTH, 1)


def clip_upper(c: Column, cap: Column) -> Column:
    """``c``, or ``cap`` where it is larger; nulls stay null."""
    return F.when(c > cap, cap).otherwise(c)


def log_enrollment(c) -> Column:
    """ln(1 + enrollment)."""
    return F.ln(F.lit(1.0) + _col(c))


def phase_clean(c) -> Column:
    labels = {raw: label for raw, (label, _) in rules.PHASES.items()}
    return F.coalesce(F.try_element_at(_literal_map(labels), _col(c)), F.lit(rules.UNKNOWN_PHASE))


def phase_rank(c) -> Column:
    """Ordinal rank of a raw phase code; unknown codes rank 0."""
    ranks = {raw: rank for raw, (_, rank) in rules.PHASES.items()}
    return F.coalesce(F.try_element_at(_literal_map(ranks), _col(c)), F.lit(0.0))


def phase_order(label) -> Column:
    """Position of a phase label in report order, Unknown last (7)."""
    order = {p: i + 1 for i, p in enumerate(rules.PHASE_ORDER)}
    return F.coalesce(F.try_element_at(_literal_map(order), _col(label)),
                      F.lit(len(rules.PHASE_ORDER) + 1))


def status_clean(c) -> Column:
    """Status label for the four listed codes, null otherwise."""
    return F.try_element_at(_literal_map(rules.STATUSES), _col(c))


def is_failed(status) -> Column:
    """1 for a terminated trial, 0 for a completed one, null otherwise."""
    s = _col(status)
    return (F.when(s == "TERMINATED", F.lit(1))
            .when(s == "COMPLETED", F.lit(0))
            .cast("int"))


def first_keyword(text_upper: Column, keywords, default: str) -> Column:
    """First keyword (in rule order) found as a substring, else ``default``."""
    expr = None
    for kw in keywords:
        hit = text_upper.contains(kw)
        expr = F.when(hit, F.lit(kw)) if expr is None else expr.when(hit, F.lit(kw))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def intervention_type(c) -> Column:
    return first_keyword(F.upper(_col(c)), rules.INTERVENTION_TYPES, rules.OTHER_INTERVENTION)


def masking_type(c) -> Column:
    return first_keyword(F.upper(_col(c)), [m for m, _ in rules.MASKING_LEVELS], rules.NO_MASKING)


def allocation_type(c) -> Column:
    design = F.upper(_col(c))
    return (F.when(design.isNull(), F.lit(rules.ALLOCATION_UNKNOWN))
            .when(design.contains("NON_RANDOMIZED"), F.lit(rules.ALLOCATION_NON_RANDOMIZED))
            .when(design.contains("RANDOMIZED"), F.lit(rules.ALLOCATION_RANDOMIZED))
            .otherwise(F.lit(rules.ALLOCATION_OTHER)))


def medical_domain(c) -> Column:
    """First domain whose keyword occurs in the lower-cased conditions, else Other."""
    text = F.lower(_col(c))
    expr = None
    for domain, keywords in rules.MEDICAL_DOMAINS:
        hit = reduce(lambda a, b: a | b, [text.contains(k) for k in keywords])
        expr = F.when(hit, F.lit(domain)) if expr is None else expr.when(hit, F.lit(domain))
    return F.coalesce(expr, F.lit(rules.OTHER_DOMAIN))


def funder_rank(c) -> Column:
    return F.coalesce(F.try_element_at(_literal_map(rules.FUNDER_RANKS), _col(c)), F.lit(0)).cast("int")


def masking_rank(c) -> Column:
    ranks = dict(rules.MASKING_LEVELS)
    return F.coalesce(F.try_element_at(_literal_map(ranks), _col(c)), F.lit(0)).cast("int")


def is_randomized(allocation) -> Column:
    return _col(allocation).eqNullSafe(rules.ALLOCATION_RANDOMIZED).cast("int")


def years_since(c, base: int = rules.BASE_YEAR) -> Column:
    return (_col(c) - F.lit(base)).cast("int")


def risk_label(p) -> Column:
    """Trial risk band: below 0.20 Low, below 0.40 Moderate, else High."""
    p = _col(p)
    (lo, lo_label, _), (mid, mid_label, _) = rules.RISK_BANDS
    return (F.when(p < lo, F.lit(lo_label)).when(p < mid, F.lit(mid_label))
            .when(p.isNotNull(), F.lit(rules.HIGH_RISK_LABEL)))


def risk_level(p) -> Column:
    """Service risk level: LOW, MODERATE or HIGH, from the unrounded probability."""
    p = _col(p)
    (lo, _, lo_level), (mid, _, mid_level) = rules.RISK_BANDS
    return (F.when(p < lo, F.lit(lo_level)).when(p < mid, F.lit(mid_level))
            .when(p.isNotNull(), F.lit(rules.HIGH_RISK_LEVEL)))


def recommendation(level) -> Column:
    return F.try_element_at(_literal_map(rules.RECOMMENDATIONS), _col(level))


def short_name(c) -> Column:
    """First whitespace-separated word of a sponsor name."""
    return F.regexp_extract(_col(c), r"\S+", 0)


def slug(c) -> Column:
    """File-safe name: spaces to '_', '/' to '-'."""
    return F.translate(_col(c), " /", "_-")


def percent_label(p) -> Column:
    """Probability as a percent with one decimal and a '%' sign, e.g. '28.9%'."""
    pct = round_half_even(_col(p) * 100.0, 1)
    return F.concat(F.format_string("%.1f", pct), F.lit("%"))


def stand_in_score(nct_number, enrollment) -> Column:
    """Deterministic stand-in termination probability for testing risk reports.

    p = (d * 37 mod 300 + (250 if enrollment < 13 else 0)) / 1000 with d the
    integer after 'NCT' in the trial number.
    """
    d = F.substr(_col(nct_number), F.lit(4)).try_cast("bigint")
    bump = F.when(_col(enrollment) < 13, F.lit(250)).otherwise(F.lit(0))
    return ((d * 37) % 300 + bump).cast("double") / 1000.0

