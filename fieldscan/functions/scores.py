"""Rules over class probabilities: alignment to class slots, top class, risk band (SQL text)."""

from __future__ import annotations

from fieldscan.functions.sql import lit, name

# Number of disease class slots of the classifier.
CLASS_SLOTS = 19
# Risk bands on the top-class probability: below LOW_BELOW is Low, below HIGH_FROM Medium.
LOW_BELOW = 0.4
HIGH_FROM = 0.7

NO_MODEL_DISEASE = "Error: Model not loaded"
FALLBACK_RISK = "Fallback Estimate"
UNKNOWN_RISK = "Unknown"


def valid_probs(classes: str, probs: str) -> str:
    """True when probabilities exist, hold no NaN and match the class list in length."""
    c, p = name(classes), name(probs)
    return f"coalesce({p} IS NOT NULL AND {c} IS NOT NULL AND size({p}) = size({c}) AND NOT exists({p}, x -> isnan(x)), false)"


def align_probabilities(classes: str, probs: str, slots: int = CLASS_SLOTS) -> str:
    """Place each probability at the slot of its class id; 0.0 for classes the model lacks.

    NULL when the probabilities are missing or do not match the class list in length.
    The slots are unrolled so the expression stays inside generated code.
    """
    c, p = name(classes), name(probs)
    entries = ", ".join(f"coalesce(get({p}, array_position({c}, {i}) - 1), 0D)" for i in range(slots))
    return f"CASE WHEN {p} IS NOT NULL AND {c} IS NOT NULL AND size({p}) = size({c}) THEN array({entries}) END"


def top_probability(aligned: str) -> str:
    """Largest entry; NULL when the array is NULL or holds a NaN."""
    a = name(aligned)
    return f"CASE WHEN {a} IS NOT NULL AND NOT exists({a}, x -> isnan(x)) THEN array_max({a}) END"


def top_index(aligned: str) -> str:
    """0-based position of the largest entry, the first on a tie; NULL as for top_probability."""
    a = name(aligned)
    top = top_probability(aligned)
    return f"CAST(array_position({a}, {top}) - 1 AS INT)"


def risk_level(probability: str) -> str:
    """Low below 0.4, Medium below 0.7, else High; Unknown for NULL and NaN."""
    p = name(probability)
    return (
        f"CASE WHEN {p} IS NULL OR isnan({p}) THEN {lit(UNKNOWN_RISK)} WHEN {p} < {LOW_BELOW}D THEN 'Low' "
        f"WHEN {p} < {HIGH_FROM}D THEN 'Medium' ELSE 'High' END"
    )


def class_label(class_id: str, disease: str) -> str:
    """Disease name of a class, else ``Class_<id>``; NULL without a class."""
    i = name(class_id)
    return f"CASE WHEN {i} IS NOT NULL THEN coalesce({name(disease)}, concat('Class_', CAST({i} AS STRING))) END"


def template_key(risk: str) -> str:
    """Advice template of a risk band; NULL for Unknown."""
    r = name(risk)
    return f"CASE {r} WHEN 'High' THEN 'high' WHEN 'Medium' THEN 'medium' WHEN 'Low' THEN 'low' END"
