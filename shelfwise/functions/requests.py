"""Column expressions that read create-product request bodies.

A body is parsed once into a VARIANT; field values are then read with typed `try_variant_get`,
so a wrong type or an unparsable value becomes null instead of failing the job (ANSI mode).
The coercions are those of the product-creation endpoint that sent the requests: names and SKUs are stringified and stripped
of Unicode white space, prices are decimals from numbers or text, ids and quantities are
integers where numbers truncate toward zero, `true` is 1 and text must be integral.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.columns import blank_to_null, strip_space

REQUIRED_FIELDS = ("name", "sku", "price", "warehouse_id")

# Price text accepted as a decimal: optional sign, digits with an optional point, optional
# exponent, or infinity in any case. NaN, underscores and anything else are rejected.
_DECIMAL_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"
_INFINITE_TEXT = r"^[+-]?(?i:inf|infinity)$"
_NONZERO_MANTISSA = r"^[+-]?[0-9]*\.?[0-9]*[1-9]"

# Largest value of a NUMERIC(12,2) column.
MAX_PRICE = "9999999999.99"
MAX_INT = 2_147_483_647
MAX_NAME_LENGTH = 255
MAX_SKU_LENGTH = 100


ALLOW_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def parsed_body(body: Column) -> Column:
    """The body as a VARIANT; null when malformed. Where a key repeats, its last value counts if
    the session allows repeated keys in variants (`ALLOW_REPEATED_KEYS`)."""
    return F.try_parse_json(body)


def body_keys(body: Column) -> Column:
    """Top-level keys in order of appearance (escapes decoded); null unless an object."""
    return F.json_object_keys(body)


def single_json_value(body: Column) -> Column:
    """True when the text holds exactly one JSON value and nothing after it.

    The parser stops after the first complete value, so the text is put into an array alone and
    again with a second element: only a lone value makes arrays of exactly one and two elements.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def valid_body(v: Column, keys: Column, body: Column) -> Column:
    """One JSON object with at least one key and no repeated key."""
    return (
        v.isNotNull()
        & keys.isNotNull()
        & (F.size(keys) > 0)
        & (F.size(keys) == F.size(F.array_distinct(keys)))
        & single_json_value(body)
    )


def field(v: Column, name: str) -> Column:
    """The field as a VARIANT: SQL null when absent, a variant null when JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def missing_fields(keys: Column) -> Column:
    """Required keys absent from the object, in the order name, sku, price, warehouse_id."""
    required = F.array(*[F.lit(f) for f in REQUIRED_FIELDS])
    return F.filter(required, lambda k: ~F.array_contains(keys, k))


def text_fields(body: Column) -> Column:
    """The struct of `name` and `sku` as text: strings as they are, other values as JSON text with the
    keys of objects in their order, null as null. Of a repeated field, the last value counts."""
    return F.from_json(body, "name string, sku string")


def clean_name(text: Column) -> Column:
    return blank_to_null(strip_space(text))


def clean_sku(text: Column) -> Column:
    return blank_to_null(F.upper(strip_space(text)))


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def price_text(value: Column) -> Column:
    """Numeric text of a price: a JSON number's text, or a string stripped of outer spaces."""
    kind = _kind(value)
    numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    return (
        F.when(kind == "STRING", strip_space(F.try_variant_get(value, "$", "string")))
        .when(numeric, F.try_variant_get(value, "$", "string"))
    )


def price_syntax_ok(text: Column) -> Column:
    return F.coalesce(text.rlike(_DECIMAL_TEXT), F.lit(False))


def price_positive(text: Column) -> Column:
    """Above zero before rounding, decided on the text so no precision is lost."""
    unsigned_positive = ~text.startswith("-")
    return unsigned_positive & (text.rlike(_NONZERO_MANTISSA) | text.rlike(_INFINITE_TEXT))


def price_infinite(text: Column) -> Column:
    return F.coalesce(text.rlike(_INFINITE_TEXT), F.lit(False))


def price_value(text: Column) -> Column:
    """Rounded half up to cents; null when infinite or beyond 38 digits."""
    return F.when(~price_infinite(text), text.try_cast("decimal(38,2)"))


_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMERIC_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def integer_parts(value: Column) -> Column:
    """Integer coercion of a field, as a struct of `valid`, `sign` (-1, 0, 1) and `value`.

    Numbers truncate toward zero, `true` is 1 and `false` 0, text must be integral (outer white
    space allowed); anything else, JSON null included, is not valid. `value` is null when the
    integer does not fit 64 bits, which still counts as a valid (if unusable) integer.
    """
    kind = _kind(value)
    text = strip_space(F.try_variant_get(value, "$", "string"))
    dbl = F.try_variant_get(value, "$", "double")
    numeric = kind.rlike(_NUMERIC_KIND) & dbl.isNotNull() & ~F.isnan(dbl)
    integral_text = (kind == "STRING") & F.coalesce(text.rlike(_INTEGER_TEXT), F.lit(False))
    boolean = kind == "BOOLEAN"
    text_nonzero = text.rlike("[1-9]")
    sign = (
        F.when(boolean, F.when(F.try_variant_get(value, "$", "boolean"), 1).otherwise(0))
        .when(numeric, F.when(dbl >= 1, 1).when(dbl <= -1, -1).otherwise(0))
        .when(integral_text, F.when(~text_nonzero, 0).when(text.startswith("-"), -1)
              .otherwise(1))
    )
    number = (
        F.when(boolean | numeric, F.try_variant_get(value, "$", "bigint"))
        .when(integral_text, text.try_cast("bigint"))
    )
    return F.struct(
        (boolean | numeric | integral_text).alias("valid"),
        sign.alias("sign"),
        number.alias("value"),
    )
