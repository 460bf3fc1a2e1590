"""The rental gate: does a sale's main page describe a vehicle rental?"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bopages import rules
from bopages.functions import text as T


def gate_columns(html: Column) -> dict[str, Column]:
    """Columns ``passed``, ``reason``, ``rules_hit`` and ``matched_text`` of the three content rules.

    Rule 1 is the literal ``<h5>`` heading, rule 2 the three words separated by any white space
    (no-break space included), rule 3 ``type de vente`` followed on the same line by the
    subscription type code.  An empty or missing body gives ``empty_html`` and no count.
    """
    empty = html.isNull() | (html == "")
    r1 = F.lower(html).contains(rules.GATE_H5)
    words = F.regexp_substr(html, F.lit(rules.GATE_WORDS))
    r2 = words.isNotNull()
    type_span = F.regexp_substr(F.lower(html), F.lit(rules.GATE_TYPE))
    r3 = type_span.isNotNull()
    hits = r1.cast("int") + r2.cast("int") + r3.cast("int")
    passed = F.when(empty, F.lit(False)).otherwise(hits > 0)
    return {
        "passed": passed,
        "reason": F.when(empty, F.lit("empty_html"))
        .when(hits > 0, F.lit("location_de_vehicule_found"))
        .otherwise(F.lit("missing_location_de_vehicule")),
        "rules_hit": F.when(~empty, hits),
        "matched_text": F.when(empty, F.lit(None).cast("string"))
        .when(r1, F.lit(rules.GATE_H5_TEXT))
        .when(r2, words)
        .when(r3, type_span),
    }


def gate_passed(html: Column) -> Column:
    """Whether any of the three rules is met; each needs the word ``location``, so pages without it are not searched."""
    low = F.lower(html)
    found = low.contains(rules.GATE_H5) | html.rlike(rules.GATE_WORDS) | low.rlike(rules.GATE_TYPE)
    return F.coalesce(T.folded(html).contains("location") & found, F.lit(False))
