"""Validation and scoring of risk-scoring requests.

Each request carries a JSON body with the eleven scoring fields. Bodies are
parsed into Spark's VARIANT type, so every field's JSON type, presence and
value is checked with native expressions: no Python runs per request, and
the same code serves a table or a stream (there is no state across rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions import columns as C
from trialscope.functions import rules
from trialscope.operators import features, models

# Tasks for each core among which requests are dealt, so that a slow one holds up little.
TASKS_PER_CORE = 2

# Text that holds a plain decimal number (optionally signed, with exponent).
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

TYPED = {"number": "double", "integer": "bigint", "string": "string"}
OUTPUT_TYPES = {"sponsor_size": "bigint", "funder_rank": "int", "masking_rank": "int",
                "is_randomized": "int", "years_since_2005": "int"}
REQUEST_FIELD_ORDER = [f for f, *_ in rules.REQUEST_FIELDS[:9]] + ["intervention_type", "medical_domain"]


def _numeric_type(t: Column) -> Column:
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _field_checks(x: Column, t: Column, text: Column, field: str, kind: str, lower,
                  lower_inclusive: bool, upper):
    """(reason or null, typed value or null) for one field.

    ``x`` is the field's variant (SQL null when absent), ``t`` its JSON type
    name and ``text`` its value as text.
    """
    missing = x.isNull()
    is_null = F.is_variant_null(x)
    if kind == "string":
        ok_type = t == "STRING"
        value = text
        in_range = F.lit(True)
    else:
        number = F.col(f"__n_{field}")
        finite = ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
        ok_type = number.isNotNull()
        if kind == "integer":
            ok_type = ok_type & finite & (number == F.floor(number))
            value = F.col(f"__e_{field}")
            in_range = value.isNotNull()
        else:
            value = number
            in_range = finite
        if lower is not None:
            in_range = in_range & ((number >= lower) if lower_inclusive else (number > lower))
        if upper is not None:
            in_range = in_range & (number <= upper)
    reason = (F.when(missing, F.lit(f"{field}: missing"))
              .when(is_null, F.lit(f"{field}: null"))
              .when(~ok_type, F.lit(f"{field}: wrong type"))
              .when(~in_range, F.lit(f"{field}: out of range")))
    return reason, value


def validate_requests(requests: DataFrame, keep: Sequence[str] = ("request_id", "received_at")) -> DataFrame:
    """``keep``, accepted flag, reasons in field order, and typed field values per request.

    The body is parsed once and each field extracted once; the projections
    are staged so the optimizer does not inline the parse into every check.
    Of a field that a body repeats, the last value counts; the session is set
    to parse such bodies.

    Requests are small and take long to check and score, so a file that one task
    reads in a moment would keep it busy for minutes. They are dealt to all cores first.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    tasks = TASKS_PER_CORE * requests.sparkSession.sparkContext.defaultParallelism
    dealt = requests.select(*keep, "payload").repartition(tasks)
    parsed = dealt.select(*keep, F.try_parse_json(F.col("payload")).alias("__v"))
    parsed = parsed.select(
        *keep,
        F.coalesce(F.schema_of_variant("__v").startswith("OBJECT"), F.lit(False)).alias("__obj"),
        *[F.try_variant_get("__v", f"$.{f}", "variant").alias(f"__x_{f}") for f, *_ in rules.REQUEST_FIELDS])
    typed = parsed.select(
        *keep, "__obj",
        *[c for f, *_ in rules.REQUEST_FIELDS for c in (
            F.col(f"__x_{f}"),
            F.schema_of_variant(f"__x_{f}").alias(f"__t_{f}"),
            F.try_variant_get(f"__x_{f}", "$", "string").alias(f"__s_{f}"))])
    # Each numeric field's value, from a JSON number or a string holding one.
    typed = typed.select("*", *[
        (F.when(_numeric_type(F.col(f"__t_{f}")), F.try_variant_get(f"__x_{f}", "$", "double"))
         .when((F.col(f"__t_{f}") == "STRING") & F.col(f"__s_{f}").rlike(NUMBER_TEXT),
               F.trim(F.col(f"__s_{f}")).try_cast("double"))).alias(f"__n_{f}")
        for f, kind, *_ in rules.REQUEST_FIELDS if kind != "string"], *[
        # Whole numbers come from the text: beyond 2^53 a double would change them.
        F.trim(F.col(f"__s_{f}")).try_cast("decimal(38,9)").try_cast("bigint").alias(f"__e_{f}")
        for f, kind, *_ in rules.REQUEST_FIELDS if kind == "integer"])
    reasons, values = [], {}
    for field, kind, lower, lower_inclusive, upper in rules.REQUEST_FIELDS:
        reason, value = _field_checks(F.col(f"__x_{field}"), F.col(f"__t_{field}"),
                                      F.col(f"__s_{field}"), field, kind, lower, lower_inclusive, upper)
        values[field] = value.try_cast(OUTPUT_TYPES.get(field, TYPED[kind]))
        # A number that its column can't hold is out of range, whatever the field's bounds.
        reasons.append(F.coalesce(reason, F.when(values[field].isNull(), F.lit(f"{field}: out of range"))))
    is_object = F.col("__obj")
    checked = typed.select("*", *[r.alias(f"__r_{f}") for (f, *_), r in zip(rules.REQUEST_FIELDS, reasons)])
    checked = checked.select(*keep, "__obj",
                             *[F.col(f"__r_{f}") for f in values],
                             *[F.when(F.col(f"__r_{f}").isNull(), v).alias(f) for f, v in values.items()])
    # Concatenating optional one-element arrays keeps the list in generated
    # code (a lambda filter would force interpreted evaluation).
    none = F.array().cast("array<string>")
    listed = F.concat(*[F.when(F.col(f"__r_{f}").isNotNull(), F.array(F.col(f"__r_{f}"))).otherwise(none)
                        for f, *_ in rules.REQUEST_FIELDS])
    all_reasons = F.when(is_object, listed).otherwise(F.array(F.lit("payload: not a JSON object")))
    out = checked.select(*keep, all_reasons.alias("reasons"),
                         *[F.when(is_object, F.col(f)).alias(f) for f in values])
    out = out.withColumn("accepted", F.size("reasons") == 0)
    return out.select(*keep, "accepted", "reasons", *REQUEST_FIELD_ORDER)


def score_requests(validated: DataFrame, art: models.Artifacts) -> DataFrame:
    """Probability (four decimals), risk level and recommendation for accepted requests.

    The two category strings are coded with the saved tables (exact match,
    unseen values 0); the level comes from the unrounded probability.
    """
    coded = features.encode(validated, "intervention_type", art.codes, "intervention_code")
    coded = features.encode(coded, "medical_domain", art.codes, "domain_code")
    # Rejected rows pass through the model with zeros and get their answer
    # nulled afterwards, so table and stream both score in a single pass.
    accepted = F.col("accepted")
    coded = coded.withColumns({f: F.when(accepted, F.col(f).cast("double")).otherwise(F.lit(0.0))
                               for f in art.features})
    scored = models.predict(art.model, coded, "__p")
    level = F.when(accepted, C.risk_level("__p"))
    return scored.select(
        "request_id", "received_at", "accepted", "reasons",
        F.when(accepted, F.bround(F.col("__p"), 4)).alias("failure_probability"),
        level.alias("risk_level"), C.recommendation(level).alias("recommendation"))
