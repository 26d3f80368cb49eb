"""Column expressions shared by the jobs.

The normal distribution function and its inverse are written as plain SQL
arithmetic so that they stay inside Spark's generated code (no Python per
row) and so that the same text can be evaluated by another SQL engine when a
result is cross-checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cumulative normal distribution, Hart's double-precision rational
# approximation as published by West (2005): numerator and denominator
# coefficients from the highest power down, and the switch point 10/sqrt(2).
HART_NUMERATOR = [
    0.0352624965998911, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
]
HART_DENOMINATOR = [
    0.0883883476483184, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
]
HART_SWITCH = 7.07106781186547

# Inverse normal distribution, Wichura's algorithm AS 241 (PPND16):
# coefficients of each rational function, lowest power first.
AS241_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
           13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
           33430.575583588128105, 2509.0809287301226727]
AS241_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
           21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
           5226.495278852545925]
AS241_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
           3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
           0.0227238449892691845833, 7.7454501427834140764e-4]
AS241_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
           0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
           1.05075007164441684324e-9]
AS241_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
           0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
           2.71155556874348757815e-5, 2.01033439929228813265e-7]
AS241_F = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
           7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
           2.04426310338993978564e-15]


def _horner(coefs_high_first: list[float], x: str) -> str:
    text = repr(coefs_high_first[0])
    for c in coefs_high_first[1:]:
        text = f"(({text}) * {x} + {c!r})"
    return text


def normal_cdf_sql(x: str) -> str:
    """SQL text for the standard normal distribution function at ``x``."""
    ax = f"abs({x})"
    e = f"exp(-({ax}) * ({ax}) / 2.0)"
    near = f"({e} * {_horner(HART_NUMERATOR, ax)} / {_horner(HART_DENOMINATOR, ax)})"
    far = f"({ax} + 0.65)"
    for k in (4, 3, 2, 1):
        far = f"({ax} + {k}.0 / {far})"
    far = f"({e} / {far} / 2.506628274631)"
    lower = f"(CASE WHEN {ax} > 37.0 THEN 0.0 WHEN {ax} < {HART_SWITCH} THEN {near} ELSE {far} END)"
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} > 0 THEN 1.0 - {lower} ELSE {lower} END)"


def normal_ppf_sql(p: str) -> str:
    """SQL text for the standard normal quantile at probability ``p`` in (0, 1)."""
    q = f"(({p}) - 0.5)"
    r1 = f"(0.180625 - {q} * {q})"
    central = f"({q} * {_horner(AS241_A[::-1], r1)} / {_horner(AS241_B[::-1], r1)})"
    tail_r = f"sqrt(-ln(CASE WHEN {q} < 0 THEN ({p}) ELSE 1.0 - ({p}) END))"
    r2 = f"({tail_r} - 1.6)"
    r3 = f"({tail_r} - 5.0)"
    mid = f"({_horner(AS241_C[::-1], r2)} / {_horner(AS241_D[::-1], r2)})"
    far = f"({_horner(AS241_E[::-1], r3)} / {_horner(AS241_F[::-1], r3)})"
    tail = f"(CASE WHEN {tail_r} <= 5.0 THEN {mid} ELSE {far} END)"
    signed = f"(CASE WHEN {q} < 0 THEN -{tail} ELSE {tail} END)"
    return (f"(CASE WHEN ({p}) IS NULL OR ({p}) <= 0.0 OR ({p}) >= 1.0 THEN NULL "
            f"WHEN abs({q}) <= 0.425 THEN {central} ELSE {signed} END)")


def normal_cdf(col: str) -> Column:
    return F.expr(normal_cdf_sql(f"`{col}`"))


def normal_ppf(col: str) -> Column:
    return F.expr(normal_ppf_sql(f"`{col}`"))


def missing(c: Column | str, floating: bool = True) -> Column:
    """True where a value counts as missing: NULL, or NaN in a floating column."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def present(c: Column | str, floating: bool = True) -> Column:
    return ~missing(c, floating)


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def normalized_text(c: Column | str) -> Column:
    """Lower-cased text without surrounding blanks (NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def yes_no_flag(c: Column | str, true_value: str = "yes", false_value: str = "no") -> Column:
    """1 for the true word, 0 for the false word, NULL for anything else."""
    t = normalized_text(c)
    return F.when(t == true_value, F.lit(1)).when(t == false_value, F.lit(0)).cast("int")


# Readable size units in steps of 1024; a unit is used while the value stays
# under 10240 of it.
SIZE_UNITS = ["bytes", "kB", "MB", "GB", "TB"]


def pretty_size(c: Column | str) -> Column:
    """Readable byte count: 'N bytes', then kB, MB, GB, TB.

    A value is shown in the first unit in which it, rounded half up, stays
    under 10240; terabytes are the last unit.
    """
    c = (F.col(c) if isinstance(c, str) else c).cast("double")
    expr = None
    for power in range(len(SIZE_UNITS) - 1, -1, -1):
        rounded = F.round(c / F.lit(float(1024 ** power)), 0)
        text = F.concat(rounded.cast("long").cast("string"), F.lit(" " + SIZE_UNITS[power]))
        expr = text if expr is None else F.when(rounded < 10240, text).otherwise(expr)
    return F.when(c.isNotNull(), expr)


def pretty_size_sql(x: str) -> str:
    """The same rule as :func:`pretty_size`, as SQL text."""
    expr = None
    for power in range(len(SIZE_UNITS) - 1, -1, -1):
        rounded = f"round(({x})::double / {float(1024 ** power)!r})"
        text = f"(cast(cast({rounded} as bigint) as varchar) || ' {SIZE_UNITS[power]}')"
        expr = text if expr is None else f"(CASE WHEN {rounded} < 10240 THEN {text} ELSE {expr} END)"
    return expr


def parse_number(c: Column | str, sentinels: dict[str, float | None] | None = None,
                 comma: str = "thousands") -> Column:
    """Number from formatted text such as ``$32,995``, ``12,345 mi.`` or ``(1,204 reviews)``.

    Currency signs, unit words, parentheses and blanks are removed.  With
    ``comma='thousands'`` commas are grouping separators; with ``'decimal'``
    a comma is the decimal mark.  ``sentinels`` maps whole texts (compared
    without case or surrounding blanks) to fixed values.  Anything that still
    is not a number gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(c, r"[^0-9,.\-]", "")
    if comma == "thousands":
        text = F.regexp_replace(text, ",", "")
    else:
        text = F.regexp_replace(F.regexp_replace(text, r"\.", ""), ",", ".")
    value = F.expr("try_cast(null as double)")
    value = F.when(F.length(text) > 0, text.try_cast("double"))
    if sentinels:
        key = normalized_text(c)
        for word, number in sentinels.items():
            value = F.when(key == word.strip().lower(), F.lit(number).cast("double")).otherwise(value)
    return value
