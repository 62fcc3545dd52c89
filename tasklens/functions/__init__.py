"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tasklens.functions.columns import (
    WS_CLASS,
    argmax_key,
    argmin_key,
    clip,
    exact_avg,
    exact_sum,
    hour_label,
    normalize_name,
    parse_tags,
    pct,
    r1,
    strip_ws,
)
