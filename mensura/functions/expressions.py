"""Column expressions shared by every stage.

Each rule that changes numbers (number parsing, three-place rounding, four-place
decimal rounding, month-label parsing) lives here once, as a JVM-side column
expression, so the reshaping, loading and reporting stages cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts a spreadsheet reader treats as "no value" even when the cell holds a
# string: the empty string plus these exact, case-sensitive words.
MISSING_WORDS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A plain decimal number: optional sign, digits with an optional point, and an
# optional exponent, surrounded by optional white space. No locale, no
# thousands separators, no hexadecimal, no type suffixes.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Lower-cased Portuguese month abbreviations that mark a month column.
MONTH_PREFIXES = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez")

# Four digits, an optional dash, two digits: the year and month of a label.
MONTH_LABEL_PATTERN = r"([0-9]{4})-?([0-9]{2})"

NUMERIC_CELL_TYPES = ("float", "percentage", "currency")

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def is_missing_cell(cell_type: Column, text: Column) -> Column:
    """True for a string cell whose text is empty or a missing-value word."""
    return (cell_type == "string") & (
        text.isNull() | text.isin("", *MISSING_WORDS)
    )


def cell_text(cell_type: Column, text: Column, date_value: Column) -> Column:
    """Displayed text of a cell; a date cell reads as its stored timestamp."""
    return F.when(
        cell_type == "date", F.coalesce(F.date_format(date_value, TIMESTAMP_TEXT), text)
    ).otherwise(text)


def clean_header(raw: Column) -> Column:
    """Strip Unicode white space at both ends, then turn line feeds into spaces."""
    stripped = F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(stripped, "\n", " ")


def is_month_header(header: Column) -> Column:
    """The month-column rule: a month-name prefix, or a dash anywhere."""
    low = F.lower(header)
    cond = low.contains("-")
    for prefix in MONTH_PREFIXES:
        cond = cond | low.startswith(prefix)
    return header.isNotNull() & cond


def month_label(header: Column) -> Column:
    """`YYYY-MM` from the first four-digit, optional dash, two-digit run; null if none.

    One regular-expression match per value: the whole match is either six or
    seven characters, its first four are the year and its last two the month.
    """
    match = F.regexp_extract(F.translate(header, "/", "-"), MONTH_LABEL_PATTERN, 0)
    return F.when(
        F.length(match) > 0,
        F.concat(F.substring(match, 1, 4), F.lit("-"), F.substring(match, -2, 2)),
    )


def label_month_part(label: Column) -> Column:
    return F.substring(label, 6, 2).cast("int")


def month_from_label(label: Column) -> Column:
    """First day of the labelled month; null when absent or the month is not 01-12."""
    mm = label_month_part(label)
    yyyy = F.substring(label, 1, 4).cast("int")
    return F.when(label.isNotNull() & mm.between(1, 12), F.make_date(yyyy, mm, F.lit(1)))


def month_from_name(header: Column) -> Column:
    """First day of the month of a header such as 'mar/19', 'MAR-2019' or 'mar 2019'; null for any other."""
    pattern = rf"^(?i)({'|'.join(MONTH_PREFIXES)})[/ -]([0-9]{{4}}|[0-9]{{2}})$"
    name = F.lower(F.regexp_extract(header, pattern, 1))
    year = F.regexp_extract(header, pattern, 2)
    number = F.array_position(F.array(*[F.lit(m) for m in MONTH_PREFIXES]), name).cast("int")
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    return F.when(number > 0, F.make_date(full_year.try_cast("int"), number, F.lit(1)))


def month_reason(label: Column) -> Column:
    """Why a label gives no month: 'no match' or 'invalid month'; null when valid."""
    mm = label_month_part(label)
    return (
        F.when(label.isNull(), F.lit("no match"))
        .when(~mm.between(1, 12), F.lit("invalid month"))
    )


def parse_decimal_text(text: Column) -> Column:
    """Text read as a plain decimal number; anything else, or an overflow, is null.

    The pattern decides what is a number; the cast (which ignores surrounding
    white space) reads it.
    """
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def cell_number(cell_type: Column, text: Column, number: Column) -> Column:
    """Numeric value of a cell: the stored number of numeric cells, else parsed text."""
    return F.when(cell_type.isin(*NUMERIC_CELL_TYPES), number).otherwise(
        parse_decimal_text(text)
    )


def displayed_number(cell_type: Column, text: Column, number: Column) -> Column:
    """The number that a reader of the sheet sees.

    A percentage cell counts in percent, and text may end in a percent sign and have a
    decimal comma.
    """
    plain = F.translate(F.regexp_replace(text, "%$", ""), ",", ".")
    return F.when(cell_type == "percentage", number * 100).otherwise(cell_number(cell_type, plain, number))


def round3(value: Column) -> Column:
    """Three decimal places with binary half-even ties: rint(v * 1000) / 1000."""
    return F.rint(value * F.lit(1000.0)) / F.lit(1000.0)


def number_text(value: Column) -> Column:
    """Shortest plain decimal text of a double; whole numbers lose the '.0'."""
    whole = (value == F.floor(value)) & (F.abs(value) < F.lit(1e15))
    text = value.cast("string")
    # Doubles from 10^7 up and below 10^-3 print with an exponent.
    plain = F.regexp_replace(text.cast("decimal(38,20)").cast("string"), r"\.?0+$", "")
    fraction = F.when(text.contains("E") & (F.abs(value) < F.lit(1e15)), plain).otherwise(text)
    return F.when(whole, value.cast("long").cast("string")).otherwise(fraction)


def cell_raw(cell_type: Column, text: Column, number: Column, date_value: Column) -> Column:
    """What a cell holds, as text: stored number, stored timestamp, or the text."""
    return (
        F.when(cell_type.isin(*NUMERIC_CELL_TYPES), number_text(number))
        .when(cell_type == "date", F.date_format(date_value, TIMESTAMP_TEXT))
        .otherwise(text)
    )


def decimal4(value: Column) -> Column:
    """A double as decimal(18,4): 15 significant digits, then round half away from zero.

    The double is written in scientific notation with 15 significant digits and
    read back as a decimal before rounding, which is what a database does when
    it casts a float to an unbounded numeric.
    """
    sci = F.call_function("format_number", value, F.lit("0.00000000000000E0"))
    return F.round(sci.cast("decimal(38,20)"), 4).cast("decimal(18,4)")


def relative_change(x: Column, previous: Column) -> Column:
    """(x - previous) / previous rounded as decimal4; null when previous is 0."""
    return decimal4(F.when(previous != 0, (x - previous) / previous))


def scaled_sum(dec4: Column, copies: Column | int = 1) -> Column:
    """Exact sum of a decimal(18,4) column times 10^4, as a long; each value counts `copies` times."""
    return F.sum((dec4 * F.lit(10000)).cast("long") * copies)


def rounded_mean(scaled: Column, n: Column) -> Column:
    """Exact mean of n values whose scaled (x10^4) sum is given, rounded half away
    from zero to 4 places, as decimal(18,4). Null when n is 0."""
    q = F.call_function("div", F.lit(2) * F.abs(scaled) + n, F.lit(2) * n)
    signed = F.when(scaled < 0, -q).otherwise(q)
    return F.when(n > 0, (signed.cast("decimal(18,0)") / F.lit(10000)).cast("decimal(18,4)"))


def float_text(value: Column) -> Column:
    """Shortest decimal text of a double with a '.0' on whole numbers (80.0, 87.53).

    Plain notation from 1e-4 up to 1e16, scientific notation outside it.
    """
    java = value.cast("string")
    plain = F.regexp_replace(java.cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.regexp_replace(plain, r"\.$", ".0")
    in_range = (F.abs(value) >= F.lit(1e-4)) & (F.abs(value) < F.lit(1e16))
    return F.when(java.contains("E") & in_range, plain).otherwise(java)
