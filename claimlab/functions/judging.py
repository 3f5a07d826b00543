"""Prompt construction and strict validation of the judging model's replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The system message sent with every claim, word for word.
SYSTEM_PROMPT = (
    "You are an expert patent analyst. Evaluate the following patent claim. "
    "Rely ONLY on the provided text. Do not hallucinate external metadata. "
    "Provide your final assessment strictly in the requested format."
)
# The user message is this prefix, one LF, then the claim text unchanged.
USER_PREFIX = "Claim Text:"

# Descriptions of the three reply fields. The question itself (is this green
# technology?) is stated only here, so a client must pass them to the model.
FIELD_DESCRIPTIONS = {
    "llm_green_suggested": ("1 if the claim describes green technology (e.g., climate change "
                            "mitigation, renewable energy, clean tech), 0 if not."),
    "llm_confidence": "Confidence level in the prediction.",
    "llm_rationale": ("1-3 sentences explaining the reasoning. You MUST cite specific phrases "
                      "from the claim text."),
}
CONFIDENCE_LEVELS = ("low", "medium", "high")
FALLBACK_PREFIX = "Error generating response: "
INVALID_REPLY_REASON = "reply does not match the assessment schema"

#: JSON schema of the reply, for clients that support structured output.
ASSESSMENT_JSON_SCHEMA = {
    "title": "LLMAssessment",
    "type": "object",
    "properties": {
        "llm_green_suggested": {"type": "integer",
                                "description": FIELD_DESCRIPTIONS["llm_green_suggested"]},
        "llm_confidence": {"type": "string", "enum": list(CONFIDENCE_LEVELS),
                           "description": FIELD_DESCRIPTIONS["llm_confidence"]},
        "llm_rationale": {"type": "string", "description": FIELD_DESCRIPTIONS["llm_rationale"]},
    },
    "required": ["llm_green_suggested", "llm_confidence", "llm_rationale"],
}


def user_message(text: str | Column = "text") -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(USER_PREFIX + "\n"), col)


def render_prompts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``system`` and ``user`` messages; a null text gives a null user message."""
    return df.withColumn("system", F.lit(SYSTEM_PROMPT)).withColumn("user", user_message(text))


def parse_suggestion(v: Column) -> Column:
    """The suggestion as an INT, or null when the JSON value is not integral.

    Accepted: JSON integers, numbers with a zero fraction (1.0), strings of a
    decimal integer ('1') and booleans (true = 1). Rejected: 0.5, 'green',
    null, and values outside the INT range.
    """
    f = F.try_variant_get(v, "$.llm_green_suggested", "variant")
    kind = F.schema_of_variant(f)
    as_dbl = F.try_variant_get(f, "$", "double")
    as_str = F.try_variant_get(f, "$", "string")
    as_int = F.try_variant_get(f, "$", "int")
    integral_number = (kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
                       | ((kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"))
                          & (as_dbl == F.floor(as_dbl))))
    return (F.when(integral_number, as_int)
             .when((kind == "STRING") & as_str.rlike(r"^[+-]?[0-9]+$"), as_str.try_cast("int"))
             .when(kind == "BOOLEAN", F.when(as_str == "true", F.lit(1)).otherwise(F.lit(0))))


def parse_assessment(response: str | Column = "response", status: str | Column = "status",
                     error: str | Column = "error") -> Column:
    """A struct (llm_green_suggested, llm_confidence, llm_rationale, is_fallback).

    A call counts when ``status`` is 'ok' and the reply, apart from surrounding
    white space, is exactly one JSON object whose three fields pass the checks
    (extra keys are ignored). Anything else falls back to
    (null, 'low', 'Error generating response: ...'), with the call's error text
    for failed calls.
    """
    resp = F.col(response) if isinstance(response, str) else response
    st = F.col(status) if isinstance(status, str) else status
    err = F.col(error) if isinstance(error, str) else error
    v = F.try_parse_json(resp)
    # The parser ignores what follows a value. Inside an array and an object, only a lone value parses.
    listed = F.try_parse_json(F.concat(F.lit("["), resp, F.lit("]")))
    alone = (listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
             & F.try_parse_json(F.concat(F.lit('{"r":'), resp, F.lit("}"))).isNotNull())
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & alone, F.lit(False))
    sug = parse_suggestion(v)
    conf_kind = F.schema_of_variant(F.try_variant_get(v, "$.llm_confidence", "variant"))
    conf = F.try_variant_get(v, "$.llm_confidence", "string")
    rat_kind = F.schema_of_variant(F.try_variant_get(v, "$.llm_rationale", "variant"))
    rat = F.try_variant_get(v, "$.llm_rationale", "string")
    ok_call = F.coalesce(st == "ok", F.lit(False))
    valid = (ok_call & is_object & sug.isNotNull()
             & F.coalesce((conf_kind == "STRING") & conf.isin(*CONFIDENCE_LEVELS), F.lit(False))
             & F.coalesce(rat_kind == "STRING", F.lit(False)))
    reason = F.when(~ok_call, F.coalesce(err, st, F.lit("call failed"))) \
              .otherwise(F.lit(INVALID_REPLY_REASON))
    return F.struct(
        F.when(valid, sug).otherwise(F.lit(None).cast("int")).alias("llm_green_suggested"),
        F.when(valid, conf).otherwise(F.lit("low")).alias("llm_confidence"),
        F.when(valid, rat).otherwise(F.concat(F.lit(FALLBACK_PREFIX), reason)).alias("llm_rationale"),
        (~valid).alias("is_fallback"),
    )


def parse_assessments(df: DataFrame, response: str = "response", status: str = "status",
                      error: str = "error") -> DataFrame:
    """Add llm_green_suggested, llm_confidence, llm_rationale and is_fallback."""
    return (df.withColumn("_assessment", parse_assessment(response, status, error))
              .select("*", "_assessment.*").drop("_assessment"))
